"""Raw-line splitting, line status, narrow records and weather buckets."""

import pyarrow.parquet as pq
import pytest

from crashlens.functions.csv_fields import split_csv_line
from crashlens.operators import lines as ln
from oracle import data_dir


def split_by_hand(line: str) -> list[str]:
    """Character-by-character splitter giving the expected fields."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            if quoted and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            else:
                quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


CASES = [
    'a,"b, c","say ""hi""",',
    "",
    "x",
    ",,",
    '"unclosed, quote',
    'ab"c,d"e,f',
    'x""y,z',
    '"""",q',
    '"a""',
    '"ab"""',
]


def test_split_matches_hand_split_on_edge_cases(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(CASES)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", split_csv_line("line").alias("f")).collect()}
    for i, s in enumerate(CASES):
        assert got[i] == split_by_hand(s), s


def test_split_matches_hand_split_on_every_landed_line(spark):
    path = f"{data_dir()}/accident_csv_lines.parquet"
    table = pq.read_table(path, columns=["line_id", "line"]).to_pydict()
    want = {i: split_by_hand(s) for i, s in zip(table["line_id"], table["line"])}
    df = spark.read.parquet(path).select("line_id", split_csv_line("line").alias("f"))
    got = {r["line_id"]: r["f"] for r in df.collect()}
    assert got == want


def _line(severity="3", start="2021-06-01 17:42:00.000000000", street="I-95 N", state="FL",
          weather="T-Storm", n=46):
    fields = [""] * 46
    fields[0], fields[2], fields[3] = "A-1", severity, start
    fields[10] = '"Crash on I-95, left lane"'
    fields[11], fields[12], fields[14], fields[28] = street, "Miami", state, weather
    return ",".join(fields[:n] if n <= 46 else fields + ["extra"] * (n - 46))


def test_narrow_record_and_status(spark):
    # All lines below are made up for the test.
    rows = [
        (1, _line()),
        (2, "too,few,columns"),
        (3, "ID,Source,Severity"),
        (4, _line(n=45)),
        (5, _line(n=47)),
        (6, _line(severity="2.0")),
        (7, _line(severity=" 4 ")),
        (8, _line(weather="\t")),
        (9, _line(state="  ")),
        (10, ""),
        (11, _line(street="  Main | St  ", weather="   ")),
    ]
    df = spark.createDataFrame(rows, "line_id long, line string")
    status = {r["line_id"]: r["status"] for r in ln.classify_lines(df).collect()}
    assert status == {1: "ok", 2: "malformed", 3: "header", 4: "malformed", 5: "malformed", 6: "malformed",
                      7: "ok", 8: "ok", 9: "malformed", 10: "malformed", 11: "ok"}
    nr = {r["line_id"]: r for r in ln.narrow_records(df).collect()}
    assert (nr[1]["severity"], nr[1]["hour"], nr[1]["state"], nr[1]["weather_bucket"]) == (3, 17, "FL", "Thunderstorm")
    assert nr[7]["severity"] == 4
    assert nr[8]["weather_bucket"] == "Unknown"
    assert nr[11]["street"] == "Main | St" and nr[11]["weather_bucket"] == "Unknown"
    q = {r["status"]: r["lines"] for r in ln.line_quality(df).collect()}
    assert sum(q.values()) == len(rows)


def test_raw_parse_keeps_46_field_rows(spark):
    df = spark.createDataFrame([(1, _line()), (2, _line(n=45)), (3, "ID,x")], "line_id long, line string")
    out = ln.parse_raw_lines(df).collect()
    assert [r["line_id"] for r in out] == [1]
    assert out[0]["description"] == "Crash on I-95, left lane"
    assert out[0]["source"] is None
