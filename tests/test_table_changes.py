"""Bulk table changes on nested records, merges, deletes and report files."""

import tempfile

import pytest
from pyspark.sql import functions as F
from crashlens.operators import documents as dc
from crashlens.operators.reports import leaderboard
from crashlens.schemas import RAW_COLUMNS
from crashlens.sources import catalog
from crashlens.sources.tables import read_raw_csv


@pytest.fixture
def reports(spark):
    # Made-up reports.
    return spark.createDataFrame(
        [("R1", 2, 1, ("Main St", "A", ["stop"])), ("R2", 3, None, ("Oak Ave", "B", None)), ("R3", None, 4, None)],
        "report_id string, severity int, vehicles int, road struct<street:string,city:string,features:array<string>>")


def test_update_where_sets_increments_and_pushes(spark, reports):
    out = dc.update_where(reports, F.col("severity") >= 2, set_values={"road.city": "Z"},
                          inc={"vehicles": 2}, push={"road.features": "junction"})
    rows = {r["report_id"]: r for r in out.collect()}
    assert rows["R1"]["road"]["city"] == "Z" and rows["R1"]["vehicles"] == 3
    assert rows["R1"]["road"]["features"] == ["stop", "junction"]
    assert rows["R2"]["vehicles"] == 2 and rows["R2"]["road"]["features"] == ["junction"]
    # NULL severity does not match: unchanged.
    assert rows["R3"]["vehicles"] == 4 and rows["R3"]["road"] is None


def test_merge_keep_and_replace(spark, reports):
    src = spark.createDataFrame([("R1", 4), ("R9", 1)], "report_id string, severity int")
    keep = {r["report_id"]: r["severity"] for r in dc.merge_reports(reports, src, ["report_id"], "keep").collect()}
    assert keep == {"R1": 2, "R2": 3, "R3": None, "R9": 1}
    rep = {r["report_id"]: r["severity"] for r in dc.merge_reports(reports, src, ["report_id"], "replace").collect()}
    assert rep == {"R1": 4, "R2": 3, "R3": None, "R9": 1}


def test_delete_keeps_null_predicates(spark, reports):
    after = dc.delete_where(reports, F.col("severity") >= 3)
    assert sorted(r["report_id"] for r in after.collect()) == ["R1", "R3"]
    assert dc.deleted_count(reports, after).first()["deleted"] == 1


def test_append_reports_with_differing_fields(spark, reports):
    more = spark.createDataFrame([("R7", 1.5)], "report_id string, distance_mi double")
    out = dc.append_reports(reports, more)
    assert out.count() == 4 and "distance_mi" in out.columns


def test_report_file_round_trip(spark):
    root = tempfile.mkdtemp(prefix="crashlens-report-")
    # A made-up street containing the place separator.
    df = spark.createDataFrame([(1, 120, 0.123449, "Exit 4 | Ramp|Town|TX")],
                               "rank int, score long, ratio double, place string")
    catalog.export_report(catalog.report_lines(df, ratio_cols=("ratio",)), f"{root}/r")
    with pytest.raises(Exception):
        catalog.export_report(catalog.report_lines(df), f"{root}/r", overwrite=False)
    back = catalog.split_place(catalog.import_report(spark, f"{root}/r", ["rank", "score", "ratio", "place"],
                                                     {"rank": "int", "score": "bigint", "ratio": "double"}))
    row = back.first()
    assert (row["rank"], row["score"], row["ratio"]) == (1, 120, 0.1234)
    assert (row["street"], row["city"], row["state"]) == ("Exit 4 | Ramp", "Town", "TX")


def test_leaderboard(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(20)], "id int, risk double")
    top = leaderboard(df, [F.col("risk").desc(), F.col("id")], 3).collect()
    assert [(r["id"], r["position"]) for r in top] == [(6, 1), (13, 2), (5, 3)]


def test_fields_of_the_wrong_type_are_null(spark):
    # Made-up documents.
    bodies = ['{"road": {"street": 5, "city": {"a": 1}, "state": "CA", "features": ["stop", 7]}, "notes": 3}',
              '{"road": "Main St", "location": {"type": 1, "coordinates": [1.5, 2.5]}}',
              '{"road": null, "report_id": "R1"}', 'not json', None]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id int, body string")
    rows = {r["doc_id"]: r for r in dc.typed_reports(docs).collect()}
    assert tuple(rows[0]["road"]) == (None, None, "CA", ["stop", None]) and rows[0]["notes"] is None
    assert rows[1]["road"] is None or set(rows[1]["road"]) == {None}
    assert tuple(rows[1]["location"]) == (None, [1.5, 2.5])
    assert rows[2]["road"] is None and rows[2]["report_id"] == "R1"
    assert len(rows) == 5


def test_reports_with_a_repeated_field_keep_the_others(spark):
    # Made-up document.
    body = '{"report_id": "R1", "severity": 2, "notes": "old", "road": {"city": "A"}, "notes": "new"}'
    row = dc.typed_reports(spark.createDataFrame([(1, body)], "doc_id int, body string")).first()
    assert (row["report_id"], row["severity"], row["notes"], row["road"]["city"]) == ("R1", 2, "new", "A")


def test_upsert_keeps_other_rows_and_columns(spark):
    path = tempfile.mkdtemp(prefix="crashlens-upsert-") + "/table"
    first = spark.createDataFrame([("a", 1, "x"), (None, 2, "y")], "k string, n int, note string")
    second = spark.createDataFrame([("a", None, 0.5), (None, 7, None), ("b", 3, 1.5)], "k string, n int, share double")
    catalog.upsert_view(first, path, ["k"], "run-1", "2026-07-01 00:00:00")
    catalog.upsert_view(second, path, ["k"], "run-2", "2026-07-02 00:00:00")
    rows = {r["k"]: r for r in catalog.read_view(spark, path).collect()}
    assert {k: (r["n"], r["note"], r["share"]) for k, r in rows.items()} == {
        "a": (None, "x", 0.5), None: (7, "y", None), "b": (3, None, 1.5)}
    assert {r["run_id"] for r in rows.values()} == {"run-2"}
    third = spark.createDataFrame([("c", 9)], "k string, n int")
    catalog.upsert_view(third, path, ["k"], "run-3", "2026-07-03 00:00:00")
    assert catalog.read_view(spark, path).where("run_id = 'run-2'").count() == 3


def test_a_failed_write_leaves_the_table_as_it_was(spark):
    path = tempfile.mkdtemp(prefix="crashlens-versions-") + "/table"
    catalog.replace_view(spark.range(3), path, "run-1", "2026-07-01 00:00:00")
    failing = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).alias("id"))
    for write in (catalog.replace_view, lambda df, p, *run: catalog.upsert_view(df, p, ["id"], *run)):
        with pytest.raises(Exception, match="lost"):
            write(failing, path, "run-2", "2026-07-02 00:00:00")
        assert sorted(r["id"] for r in catalog.read_view(spark, path).collect()) == [0, 1, 2]
    catalog.replace_view(spark.range(5), path, "run-3", "2026-07-03 00:00:00")
    assert {(r["id"], r["run_id"]) for r in catalog.read_view(spark, path).collect()} == {(i, "run-3") for i in range(5)}


def test_csv_rows_do_not_depend_on_the_columns_read(spark):
    folder = tempfile.mkdtemp(prefix="crashlens-csv-")
    width = len(RAW_COLUMNS)
    # Made-up lines: a good one, one cut short and one with a field too many.
    lines = [",".join(RAW_COLUMNS), ",".join(["a"] * width), "b,c", ",".join(["d"] * (width + 1))]
    with open(f"{folder}/part.csv", "w") as out:
        out.write("\n".join(lines) + "\n")
    raw = read_raw_csv(spark, folder)
    assert len(raw.collect()) == len(raw.select(RAW_COLUMNS[0]).collect()) == raw.count() == 1


def test_sql_over_given_tables(spark):
    got = catalog.run_sql(spark, "SELECT count(*) AS n FROM a JOIN b USING (id)", a=spark.range(5), b=spark.range(3, 9))
    assert got.first()["n"] == 2
