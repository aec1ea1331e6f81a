"""Merging uploads into the stored curated table.  All incidents are made up."""

from pathlib import Path

from oracle import assert_same

from crashlens.operators.curate import curate
from crashlens.plans import incidents
from crashlens.schemas import RAW_COLUMNS, RAW_SCHEMA
from crashlens.sources.tables import read_curated, write_curated
from crashlens.sources.uploads import merge_upload


def _raw(spark, *rows):
    defaults = dict.fromkeys(RAW_COLUMNS) | {"start_lat": "34.0", "start_lng": "-118.0"}
    names = ("id", "severity", "start_time", "end_time", "state")
    return spark.createDataFrame([tuple((defaults | dict(zip(names, r))).values()) for r in rows], RAW_SCHEMA)


def _files(path):
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_merge_equals_its_statement(spark, base_dir):
    assert_same(incidents.curated_upload_merge(spark, base_dir), incidents.CURATED_UPLOAD_MERGE_SQL, base_dir)


def test_only_changed_partitions_are_written(spark, tmp_path):
    path = str(tmp_path / "curated")
    stored = _raw(
        spark,
        ("same", "2", "2020-05-01 08:00:00", "2020-05-01 09:00:00", "CA"),
        ("moves", "2", "2021-05-01 08:00:00", None, "NV"),  # the only row of its partition
        ("stays", "3", "2020-05-01 08:00:00", None, "CA"),
        ("alone", "2", "2019-05-01 08:00:00", None, "TX"),
    )
    write_curated(curate(stored), path)
    upload = _raw(
        spark,
        ("same", "2", "2020-05-01 08:00:00", "2020-05-01 09:00:00", "CA"),
        ("moves", "2", "2020-12-31 08:00:00", None, "OR"),  # earlier, in another state and year
        ("stays", "2", "2020-06-01 08:00:00", None, "CA"),  # later
        ("new", "4", "2022-01-01 00:00:00", None, "OR"),
        ("bad", "9", "2022-01-01 00:00:00", None, "OR"),
        (None, "2", "2022-01-01 00:00:00", None, "TX"),
    )
    before = _files(path)
    merged = merge_upload(upload, path)
    assert merged.partitions == [("NV", 2021), ("OR", 2020), ("OR", 2022)]
    assert {r["metric"]: r["value"] for r in merged.audit.collect()} == {
        "raw_rows": 6, "kept_rows": 4, "dropped_rows": 2, "severity_2": 3, "severity_4": 1}
    rows = {r["id"]: (r["state"], r["year"], r["severity"]) for r in read_curated(spark, path).collect()}
    assert rows == {"same": ("CA", 2020, 2), "moves": ("OR", 2020, 2), "stays": ("CA", 2020, 3),
                    "alone": ("TX", 2019, 2), "new": ("OR", 2022, 4)}
    after = _files(path)
    untouched = [f for f in before if "state=CA" in f or "state=TX" in f]
    assert untouched and all(after[f] == before[f] for f in untouched)
    # Merging the same upload again writes nothing.
    assert merge_upload(upload, path).partitions == [] and _files(path) == after


def test_merge_completes_one_that_stopped_halfway(spark, tmp_path):
    path = str(tmp_path / "curated")
    moved = ("moves", "2", "2020-12-31 08:00:00", None, "OR")
    # The new place is written, the old one still holds the row that lost.
    write_curated(curate(_raw(spark, moved)), path)
    curate(_raw(spark, ("moves", "2", "2021-05-01 08:00:00", None, "NV"), ("other", "1", "2021-05-01 08:00:00", None, "NV"))
           ).write.mode("append").partitionBy("state", "year").parquet(path)
    assert merge_upload(_raw(spark, moved), path).partitions == [("NV", 2021)]
    assert sorted((r["id"], r["state"]) for r in read_curated(spark, path).collect()) == [("moves", "OR"), ("other", "NV")]
    assert merge_upload(_raw(spark), path).partitions == []
