"""Statistics against direct computations, and the probe join against all pairs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from crashlens.operators import stats as st
from crashlens.plans import incidents
from crashlens.sources.tables import read_table


def _pairs_df(spark, table):
    rows = []
    for i, row in enumerate(table):
        for j, n in enumerate(row):
            rows += [(f"r{i}", j)] * n
    return spark.createDataFrame(rows, "r string, c int")


def test_chi_square_yates_on_2x2(spark):
    out = st.chi_square(_pairs_df(spark, [[20, 10], [10, 20]]), "r", "c").first()
    assert out["dof"] == 1 and out["n"] == 60
    assert out["chi2"] == pytest.approx(5.4)
    # Tail of chi-square with 1 degree of freedom: P(X >= x) = erfc(sqrt(x / 2)).
    assert out["p_value"] == pytest.approx(math.erfc(math.sqrt(5.4 / 2)), rel=1e-9)
    assert out["cramers_v"] == pytest.approx(math.sqrt(5.4 / 60))


def test_chi_square_larger_grid_without_correction(spark):
    table = [[30, 10, 5], [10, 30, 0], [5, 5, 20]]
    out = st.chi_square(_pairs_df(spark, table), "r", "c").first()
    o = np.array(table, dtype=float)
    e = o.sum(1, keepdims=True) * o.sum(0, keepdims=True) / o.sum()
    assert out["dof"] == 4
    assert out["chi2"] == pytest.approx(((o - e) ** 2 / e).sum())


def test_chi_square_p_value_at_critical_point(spark):
    p = spark.range(1).select(st.chi2_upper_tail(F.lit(3.841458820694124), F.lit(1)).alias("p")).first()["p"]
    assert p == pytest.approx(0.05, abs=1e-9)
    t = spark.range(1).select(st.t_two_sided(F.lit(2.2281388519649385), F.lit(10.0)).alias("p")).first()["p"]
    assert t == pytest.approx(0.05, abs=1e-9)


def _curated_pd(spark, base_dir):
    cur = incidents.curated(spark, base_dir)
    return cur, cur.select("severity", "visibility_mi", "is_night", "weather_bucket").toPandas()


def test_spearman_matches_ranks_of_all_rows(spark, base_dir):
    cur, pdf = _curated_pd(spark, base_dir)
    got = st.spearman(cur, "visibility_mi", "severity").first()
    d = pdf.dropna(subset=["visibility_mi", "severity"])
    rx = d["visibility_mi"].rank(method="average")
    ry = d["severity"].rank(method="average")
    rho = np.corrcoef(rx, ry)[0, 1]
    assert got["n"] == len(d)
    assert got["rho"] == pytest.approx(rho, rel=1e-9)


def test_kruskal_matches_direct_formula(spark, base_dir):
    cur, pdf = _curated_pd(spark, base_dir)
    out = st.kruskal_wallis(cur, "visibility_mi", "severity").toPandas()
    d = pdf.dropna(subset=["visibility_mi", "severity"])
    sizes = d.groupby("severity").size()
    kept = d[d["severity"].isin(sizes[sizes > 5].index)]
    r = kept["visibility_mi"].rank(method="average")
    n = len(kept)
    s = sum(r[kept["severity"] == g].sum() ** 2 / (kept["severity"] == g).sum() for g in kept["severity"].unique())
    ties = kept["visibility_mi"].value_counts()
    h = (12 / (n * (n + 1)) * s - 3 * (n + 1)) / (1 - ((ties ** 3 - ties).sum()) / (n ** 3 - n))
    assert out["h"].iloc[0] == pytest.approx(h, rel=1e-9)
    med = d.groupby("severity")["visibility_mi"].median()
    for _, row in out.iterrows():
        assert row["median"] == pytest.approx(med[row["severity"]])


def test_relative_risk_matches_direct_formula(spark, base_dir):
    cur, pdf = _curated_pd(spark, base_dir)
    out = st.relative_risk(cur).toPandas().set_index("bucket")
    overall = (pdf["severity"] >= 3).mean()
    for b, g in pdf.groupby("weather_bucket"):
        p = (g["severity"] >= 3).mean()
        half = 1.959964 * math.sqrt(p * (1 - p) / len(g))
        assert out.loc[b, "n"] == len(g)
        assert out.loc[b, "ci95_low"] == pytest.approx(round(max(0.0, p - half), 4))
        assert out.loc[b, "relative_risk"] == pytest.approx(round(p / overall, 3))


def test_mid_ranks_across_many_buckets(spark):
    values = pd.Series(np.random.default_rng(3).integers(0, 500, 5000))
    df = spark.createDataFrame(pd.DataFrame({"v": values})).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    got = {r["v"]: r["rank"] for r in st.mid_ranks(df, "v", buckets=16).collect()}
    want = dict(zip(values, values.rank(method="average")))
    assert got == pytest.approx(want)


def _haversine(lat1, lng1, lat2, lng2, r=6378.1):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lng2 - lng1) / 2) ** 2
    return 2 * r * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def test_statistics_job_equals_the_separate_tests(spark, base_dir):
    cur = incidents.curated(spark, base_dir)
    job = {r["test"]: r for r in st.statistical_tests(cur).collect()}
    chi = st.chi_square(cur, "weather_bucket", "severity").first()
    night = st.chi_square(st.severe_indicator(cur), "is_night", "severe").first()
    sp = st.spearman(cur, "visibility_mi", "severity").first()
    kw = st.kruskal_wallis_stat(cur, "visibility_mi", "severity").first()
    assert job["chi2_independence"]["statistic"] == pytest.approx(chi["chi2"])
    assert job["chi2_night_vs_severe"]["statistic"] == pytest.approx(night["chi2"])
    assert job["chi2_night_vs_severe"]["dof"] == night["dof"]
    assert job["spearman_visibility_severity"]["statistic"] == pytest.approx(sp["rho"])
    assert job["kruskal_visibility_by_severity"]["statistic"] == pytest.approx(kw["h"])
    assert job["kruskal_visibility_by_severity"]["n"] == kw["n"]


def test_medians_agree_on_both_paths(spark):
    from crashlens.operators.severity import exact_lower_medians

    pdf = pd.DataFrame({"a": np.random.default_rng(5).integers(0, 300, 4001).astype(float),
                        "b": np.random.default_rng(6).normal(size=4001)})
    pdf.loc[::7, "b"] = np.nan
    rows = [(float(a), None if np.isnan(b) else float(b)) for a, b in zip(pdf["a"], pdf["b"])]
    df = spark.createDataFrame(rows, "a double, b double")
    small = exact_lower_medians(df, ["a", "b"])
    ranged = exact_lower_medians(df, ["a", "b"], buckets=16)
    for col in ("a", "b"):
        v = np.sort(pdf[col].dropna().to_numpy())
        want = v[(len(v) + 1) // 2 - 1]
        assert small[col] == pytest.approx(want) and ranged[col] == pytest.approx(want)
