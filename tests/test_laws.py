"""Laws the audit and the sample must satisfy."""

import math

from crashlens.plans import incidents


def test_audit_counts_add_up(spark, base_dir):
    m = {r["metric"]: r["value"] for r in incidents.ingest_audit(spark, base_dir).collect()}
    sev = sum(v for k, v in m.items() if k.startswith("severity_"))
    assert sev == m["kept_rows"]
    assert m["raw_rows"] - m["kept_rows"] == m["dropped_rows"] >= 0


def test_sample_size_and_repeatability(spark, base_dir):
    n = incidents.curated(spark, base_dir).count()
    first = incidents.sample_incidents(spark, base_dir)
    ids = sorted(r["id"] for r in first.select("id").collect())
    f = 0.1
    assert abs(len(ids) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert len(set(ids)) == len(ids)
    again = sorted(r["id"] for r in incidents.sample_incidents(spark, base_dir).select("id").collect())
    assert again == ids
    assert first.columns == incidents.curated(spark, base_dir).columns
