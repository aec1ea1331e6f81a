"""Command-line entry points of the batch and streaming jobs.

    python -m crashlens curate --input RAW --output CURATED [--format csv|parquet]
    python -m crashlens merge --input LINES --curated CURATED
    python -m crashlens line-report --input LINES --output DIR --grouping weather|state|city|hour|state-hour
    python -m crashlens top-streets --input LINES --output DIR [--top-n 25] [--min-count 20]
    python -m crashlens hotspots --curated CURATED --output DIR [--k 0] [--candidates 50,100,150,200]
    python -m crashlens hexagons --curated CURATED --output DIR
    python -m crashlens same-accidents --curated CURATED --output DIR
    python -m crashlens severity-tree --curated CURATED --output DIR [--max-depth 10] [--tune] [--calibrate] [--fraction 1.0]
    python -m crashlens forecast --curated CURATED --output DIR [--top-cities 25] [--test-days 90]
    python -m crashlens rules --curated CURATED --output DIR [--min-support 0.005] [--min-confidence 0.2]
    python -m crashlens stats --curated CURATED --output DIR
    python -m crashlens reports --docs DOCS --changes CHANGES --output NEW_VERSION
    python -m crashlens live --source SRC --output DIR --checkpoints DIR [--format kafka|parquet] [--topic T]
    python -m crashlens notify --source SRC --output DIR --checkpoints DIR [--topic T] [--notify-topic T]
    python -m crashlens publish --input RAW (--brokers HOSTS [--topic T] | --output DIR) [--limit 0] [--live-weather REPLIES]
    python -m crashlens daily --tables DIR --output DIR

Every job writes Parquet result tables below ``--output``.
"""

from __future__ import annotations

import argparse
import sys
import uuid
from datetime import datetime, timezone

from pyspark.sql import functions as F

from crashlens.operators import curate as cur
from crashlens.operators import hotspots as hs
from crashlens.operators import lines as ln
from crashlens.operators import reports as rep
from crashlens.operators import rules as ru
from crashlens.operators import series as se
from crashlens.operators import severity as sv
from crashlens.operators import stats as st
from crashlens.operators.hexagons import hexagon_trend
from crashlens.operators.same_accident import same_accident_reports
from crashlens.operators.sampling import sample_rows
from crashlens.operators.weather_obs import normalize_weather
from crashlens.plans import publish, reports_docs
from crashlens.session import build_session, checkpointed
from crashlens.sources import catalog
from crashlens.sources.tables import read_curated, read_raw_csv, write_curated
from crashlens.sources.uploads import merge_upload


def _stamp():
    return uuid.uuid4().hex[:12], datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="crashlens")
    sub = p.add_subparsers(dest="job", required=True)

    a = sub.add_parser("curate")
    a.add_argument("--input", required=True)
    a.add_argument("--output", required=True)
    a.add_argument("--format", default="csv", choices=["csv", "parquet"])

    a = sub.add_parser("merge")
    a.add_argument("--input", required=True, help="table of uploaded CSV lines")
    a.add_argument("--curated", dest="output", required=True, help="stored curated table to merge them into")

    a = sub.add_parser("line-report")
    a.add_argument("--input", required=True)
    a.add_argument("--output", required=True)
    a.add_argument("--grouping", default="weather")
    a.add_argument("--overwrite", action="store_true")

    a = sub.add_parser("top-streets")
    a.add_argument("--input", required=True)
    a.add_argument("--output", required=True)
    a.add_argument("--top-n", type=int, default=25)
    a.add_argument("--min-count", type=int, default=20)
    a.add_argument("--overwrite", action="store_true")

    for name in ("hotspots", "hexagons", "same-accidents", "severity-tree", "forecast", "rules", "stats"):
        a = sub.add_parser(name)
        a.add_argument("--curated", required=True)
        a.add_argument("--output", required=True)
        if name == "hotspots":
            a.add_argument("--k", type=int, default=0)
            a.add_argument("--candidates", default="50,100,150,200")
            a.add_argument("--sweep-fraction", type=float, default=0.1)
            a.add_argument("--min-accidents", type=int, default=30)
        if name == "severity-tree":
            a.add_argument("--max-depth", type=int, default=10)
            a.add_argument("--tune", action="store_true")
            a.add_argument("--calibrate", action="store_true", help="keep a quarter of the training part for calibration")
            a.add_argument("--fraction", type=float, default=1.0)
        if name == "forecast":
            a.add_argument("--top-cities", type=int, default=25)
            a.add_argument("--test-days", type=int, default=90)
        if name == "rules":
            a.add_argument("--min-support", type=float, default=0.005)
            a.add_argument("--min-confidence", type=float, default=0.2)
            a.add_argument("--fraction", type=float, default=1.0)

    a = sub.add_parser("reports")
    a.add_argument("--docs", required=True)
    a.add_argument("--changes", required=True)
    a.add_argument("--output", required=True)

    a = sub.add_parser("live")
    a.add_argument("--source", required=True)
    a.add_argument("--output", required=True)
    a.add_argument("--checkpoints", required=True)
    a.add_argument("--format", default="kafka")
    a.add_argument("--topic", default="incidents.live")
    a.add_argument("--model")
    a.add_argument("--alert-threshold", type=float, default=70.0)
    a.add_argument("--trigger", default="5 seconds")
    a.add_argument("--starting-offsets", default="latest")

    a = sub.add_parser("notify")
    a.add_argument("--source", required=True, help="brokers that carry the alerts")
    a.add_argument("--topic", default="incidents.alerts")
    a.add_argument("--notify-topic", help="topic for the notifications; without it they go to files below the output")
    a.add_argument("--output", required=True)
    a.add_argument("--checkpoints", required=True)
    a.add_argument("--trigger", default="1 minute")
    a.add_argument("--gap-minutes", type=int, default=10)

    a = sub.add_parser("publish")
    a.add_argument("--input", required=True)
    a.add_argument("--format", default="csv", choices=["csv", "parquet"])
    a.add_argument("--brokers")
    a.add_argument("--topic", default="incidents.live")
    a.add_argument("--output", help="folder for the messages instead of a broker")
    a.add_argument("--limit", type=int, default=0, help="number of messages, 0 for all")
    a.add_argument("--live-weather", help="landed weather replies to lay over the events")

    a = sub.add_parser("daily")
    a.add_argument("--tables", required=True)
    a.add_argument("--output", required=True)

    args = p.parse_args(argv)
    spark = build_session(f"crashlens-{args.job}")
    run_id, at = _stamp()
    out = (args.output or "").rstrip("/")

    if args.job == "curate":
        raw = read_raw_csv(spark, args.input) if args.format == "csv" else spark.read.parquet(args.input)
        curated = cur.curate(raw)
        write_curated(curated, out)
        for r in cur.ingest_audit(raw, read_curated(spark, out)).collect():
            print(f"{r['metric']}\t{r['value']}")
    elif args.job == "merge":
        merged = merge_upload(ln.parse_raw_lines(spark.read.parquet(args.input)), out)
        for r in merged.audit.collect():
            print(f"{r['metric']}\t{r['value']}")
        print(f"partitions written\t{len(merged.partitions)}")
    elif args.job == "line-report":
        narrow = ln.narrow_records(spark.read.parquet(args.input))
        if args.grouping == "state-hour":
            table = rep.state_hour_counts(narrow)
            catalog.export_report(catalog.report_lines(table), out, args.overwrite)
        else:
            table = rep.severity_stats(narrow, by=args.grouping)
            catalog.export_report(catalog.report_lines(table, ("avg_severity", "severe_ratio")), out, args.overwrite)
    elif args.job == "top-streets":
        streets = rep.top_streets(ln.narrow_records(spark.read.parquet(args.input)), args.top_n, args.min_count)
        lines = streets.select(F.concat_ws(
            "\t", F.col("rank").cast("string"), F.col("severity_score").cast("string"),
            F.col("accidents").cast("string"), F.format_string("%.4f", "avg_severity"),
            F.format_string("%.4f", "severe_ratio"), F.concat_ws("|", "street", "city", "state")).alias("line"))
        catalog.export_report(lines, out, args.overwrite)
    elif args.job in ("hotspots", "hexagons", "same-accidents", "severity-tree", "forecast", "rules", "stats"):
        curated = read_curated(spark, args.curated)
        if args.job == "hotspots":
            points = curated.select("id", "lat", "lng", "severity", "city", "state", "street")
            k = args.k
            if not k:
                cands = [int(x) for x in args.candidates.split(",")]
                sweep = hs.sweep_k(sample_rows(points, args.sweep_fraction, seed=7), cands)
                catalog.replace_view(sweep, f"{out}/k_sweep", run_id, at)
                k = sweep.where("chosen").first()["k"]
            model, assigned = hs.cluster_points(points, k)
            model.write().overwrite().save(f"{out}/model")
            publish.publish_hotspots(assigned, out, run_id, at, args.min_accidents)
        elif args.job == "hexagons":
            publish.publish_hexagons(hexagon_trend(curated), out, run_id, at)
        elif args.job == "same-accidents":
            catalog.replace_view(same_accident_reports(curated), f"{out}/same_accidents", run_id, at)
        elif args.job == "severity-tree":
            if args.fraction < 1.0:
                curated = sample_rows(curated, args.fraction)
            weights = st.class_weights(curated)
            train, test = sv.split_by_id(curated, 0.8, seed=11)
            parameters = {"max_depth": args.max_depth}
            if args.tune:
                depth, min_rows, _ = max(sv.tune_tree(train, weights), key=lambda g: g[2])
                parameters = {"max_depth": depth, "min_instances": min_rows}
            calibration = None
            if args.calibrate:
                train, held = sv.split_by_id(train, 0.75, seed=12)
            model = sv.train_tree(train, weights, **parameters)
            if args.calibrate:
                calibration = sv.fit_calibration(sv.with_risk_score(sv.predict(model, held)))
            publish.publish_severity_model(model, test, f"{out}/model", out, run_id, at, calibration)
        elif args.job == "forecast":
            split = se.with_split(checkpointed(se.lag_features(se.fill_calendar(
                se.top_place_daily_counts(curated, args.top_cities)))), args.test_days)
            model = se.train_forecaster(split)
            publish.publish_forecasts(model, split, f"{out}/model", out, run_id, at)
        elif args.job == "rules":
            baskets = ru.condition_baskets(curated)
            if args.fraction < 1.0:
                baskets = sample_rows(baskets, args.fraction)
            rules = ru.severe_rules(baskets, args.min_support, args.min_confidence)
            catalog.replace_view(rules, f"{out}/rules", run_id, at)
        else:
            publish.publish_statistics(curated, out, run_id, at)
    elif args.job == "reports":
        deleted = reports_docs.store_changed_reports(
            spark.read.parquet(args.docs), spark.read.parquet(args.changes), out)
        print(f"deleted reports\t{deleted}")
    elif args.job == "live":
        from crashlens.streaming import pipeline

        stream = pipeline.read_event_stream(spark, args.source, fmt=args.format, topic=args.topic,
                                            starting_offsets=args.starting_offsets)
        model, calibration = sv.load_model(args.model) if args.model else (None, None)
        queries = pipeline.start_live_pipeline(stream, out, args.checkpoints, model=model,
                                               threshold=args.alert_threshold,
                                               trigger={"processingTime": args.trigger}, calibration=calibration)
        spark.streams.awaitAnyTermination()
        for q in queries:
            q.stop()
    elif args.job == "notify":
        from crashlens.streaming import notify, pipeline

        alerts = pipeline.read_event_stream(spark, args.source, fmt="kafka", topic=args.topic)
        sink = {"path": f"{out}/messages"} if not args.notify_topic else {
            "format": "kafka", "topic": args.notify_topic, "kafka.bootstrap.servers": args.source}
        notify.start_notifications(
            alerts.withColumnRenamed("msg_value", "value"), out, args.checkpoints, notify.message_channel(sink),
            {"processingTime": args.trigger}, args.gap_minutes).awaitTermination()
    elif args.job == "publish":
        from crashlens.plans.live import publish_export

        if not (out or args.brokers):
            p.error("publish needs --brokers or --output")
        raw = read_raw_csv(spark, args.input) if args.format == "csv" else spark.read.parquet(args.input)
        sink = {"format": "parquet", "path": out} if out else {
            "format": "kafka", "topic": args.topic, "kafka.bootstrap.servers": args.brokers}
        observed = normalize_weather(spark.read.parquet(args.live_weather)) if args.live_weather else None
        publish_export(raw, sink, F.lit(datetime.now(timezone.utc)), observed, args.limit)
    elif args.job == "daily":
        from crashlens.plans.daily import run_daily_batch

        run_daily_batch(spark, args.tables, out, run_id).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
