"""Ranking and per-state rules on small made-up inputs."""

from crashlens.operators import reports as rep


def _narrow(spark, rows):
    return spark.createDataFrame(rows, "street string, city string, state string, severity int, hour int, "
                                       "weather_bucket string")


def test_top_streets_ties_and_minimum(spark):
    rows = []
    # Score 200 from 100 records of severity 2, and from 99 records totalling 200.
    rows += [("A St", "X", "TX", 2, 8, "Clear")] * 100
    rows += [("B St", "X", "TX", 2, 8, "Clear")] * 98 + [("B St", "X", "TX", 4, 8, "Clear")]
    # 19 records: below the minimum.
    rows += [("C St", "X", "TX", 4, 8, "Clear")] * 19
    # 20 records, a street containing the separator.
    rows += [("D | E", "X", "TX", 3, 8, "Clear")] * 20
    # Blank street: never ranked.
    rows += [("", "X", "TX", 4, 8, "Clear")] * 50
    out = rep.top_streets(_narrow(spark, rows), top_n=25, min_count=20).collect()
    assert [(r["rank"], r["street"], r["accidents"]) for r in out] == [
        (1, "B St", 99), (2, "A St", 100), (3, "D | E", 20)]
    assert out[0]["severity_score"] == 200 and out[1]["severity_score"] == 200


def test_hour_factors_fill_every_hour(spark):
    sh = spark.createDataFrame([("TX", 8, 6), ("TX", 9, 2), ("ca", 1, 5)], "state string, hour int, accidents long")
    f = {(r["state"], r["hour"]): r["hour_factor"] for r in rep.hour_factors(sh).collect()}
    assert len(f) == 48
    assert f[("TX", 8)] == 1.5 and f[("TX", 9)] == 0.5 and f[("TX", 0)] == 0.0
    assert f[("ca", 1)] == 1.0


def test_state_hour_matrix_keeps_top_states(spark):
    rows = [("S%02d" % i, h, i + 1) for i in range(25) for h in (1, 2)]
    sh = spark.createDataFrame(rows, "state string, hour int, accidents long")
    states = {r["state"] for r in rep.state_hour_matrix(sh, k=20).collect()}
    assert states == {"S%02d" % i for i in range(5, 25)}


def test_peak_hours_keep_ties(spark):
    rows = [("TX", 17, 1)] * 5 + [("TX", 8, 1)] * 5 + [("TX", 9, 1)] * 3 + [("TX", 10, 1)] * 3 + [("TX", 11, 1)]
    df = spark.createDataFrame(rows, "state string, hour int, severity int")
    out = [(r["hour"], r["rnk"]) for r in rep.peak_hours(df).collect()]
    assert out == [(8, 1), (17, 1), (9, 3), (10, 3)]
