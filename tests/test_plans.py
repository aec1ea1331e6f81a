"""Physical plans: pruning, top-k, per-group limits, no Python and no cartesian products."""
from crashlens.operators import reports as rep
from crashlens.plans import incidents, live, models, statistics
from crashlens.session import work_path
from crashlens.sources.tables import read_curated, write_curated


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_pruning_on_the_curated_table(spark, base_dir):
    path = work_path(spark, "plan-curated")
    write_curated(incidents.curated(spark, base_dir), path)
    scan = read_curated(spark, path, columns=["state", "year"], states=["FL"])
    text = plan(rep.yearly_counts(scan))
    assert "PartitionFilters: [isnotnull(state" in text and "(state#" in text and "= FL)" in text


def test_top_k_and_group_limits(spark, base_dir):
    assert "TakeOrderedAndProject" in plan(incidents.top_streets_report(spark, base_dir))
    assert "TakeOrderedAndProject" in plan(incidents.top_cities(spark, base_dir))
    near = plan(models.accidents_near_probes(spark, base_dir))
    assert "WindowGroupLimit" in near


def test_no_python_and_no_cartesian_products(spark, base_dir):
    jobs = [
        incidents.severity_by_state(spark, base_dir),
        incidents.stacked_severity_stats(spark, base_dir),
        incidents.city_modal_street(spark, base_dir),
        statistics.weather_relative_risk(spark, base_dir),
        models.accidents_near_probes(spark, base_dir),
        live.live_window_risk(spark, base_dir),
        live.live_weather_overlay(spark, base_dir),
    ]
    for df in jobs:
        text = plan(df)
        assert "EvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
