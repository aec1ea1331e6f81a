"""Incidents that report the same accident under different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.geo import haversine_km, neighbour_cells, point_cell
from crashlens.session import checkpointed

MAX_MINUTES = 15
MAX_KM = 0.5
# Incidents of one small cell and quarter of an hour are linked in any case:
# its diagonal is 0.47 km at the equator and shorter elsewhere.
SMALL_CELL_DEG = 0.003
# Links between small cells are looked for in larger cells and whole hours, which a reach seldom leaves.
LARGE_CELL_DEG = 0.01


def same_accident_reports(incidents: DataFrame) -> DataFrame:
    """``id``, ``accident_id`` and ``reports`` of every incident.

    Incidents at most 15 minutes and 0.5 km apart report the same accident,
    and so do those linked through a chain of others.  ``accident_id`` is
    the smallest id of the accident and ``reports`` the number of its
    incidents.  An incident without a time or place is linked to none.

    All incidents of a small cell of space and time are one node, so a crowd
    of copies never gives pairs; only different places and times of
    neighbouring cells are compared.
    """
    placed = checkpointed(incidents.select("id", "start_time", "lat", "lng"))
    known = F.col("start_time").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    located = placed.where(known)
    named = located.select("id", _small_cell("start_time", "lat", "lng").alias("cell"))
    cells = named.groupBy("cell").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    # Few cells are linked to others; the rest are accidents of their own.
    linked = checkpointed(cells.join(_components(_linked_cells(located)), "cell"))
    totals = linked.groupBy("accident").agg(F.min("first_id").alias("accident_id"), F.sum("n").alias("reports"))
    linked = linked.join(totals, "accident").select("cell", "accident_id", "reports")
    accidents = cells.join(linked, "cell", "left").select(
        "cell", F.coalesce("accident_id", "first_id").alias("accident_id"), F.coalesce("reports", "n").alias("reports"))
    alone = placed.where(~known).select("id", F.col("id").alias("accident_id"), F.lit(1).alias("reports"))
    return named.join(accidents, "cell").select("id", "accident_id", "reports").union(alone)


def _small_cell(time: str, lat: str, lng: str) -> Column:
    """The small cell of space and quarter of an hour that a time and place lie in."""
    quarter = F.floor(F.unix_seconds(F.col(time).cast("timestamp")) / F.lit(60 * MAX_MINUTES))
    small = point_cell(lat, lng, SMALL_CELL_DEG)
    return F.struct(quarter.alias("quarter"), small["cy"].alias("cy"), small["cx"].alias("cx"))


def _linked_cells(located: DataFrame) -> DataFrame:
    """Pairs of different small cells (``node``, ``other``) with an incident each that are linked, both ways round.

    Each time and place is sent to every large cell and hour that it reaches,
    so only the bare numbers travel: the large cell and hour as one hash,
    and no small cells, which follow from the time and place.
    """
    points = located.select("start_time", "lat", "lng").distinct()
    later = F.col("start_time") + F.make_dt_interval(mins=F.lit(MAX_MINUTES))
    hours = F.array_distinct(F.array(F.date_trunc("hour", "start_time"), F.date_trunc("hour", later)))
    first = points.withColumn("hour", F.explode(hours)).withColumn(
        "area", F.explode(neighbour_cells("lat", "lng", MAX_KM, LARGE_CELL_DEG))
    ).select(F.xxhash64("hour", "area").alias("key"), F.col("start_time").alias("time"),
             F.col("lat").alias("from_lat"), F.col("lng").alias("from_lng"))
    second = points.select(
        F.xxhash64(F.date_trunc("hour", "start_time"), point_cell("lat", "lng", LARGE_CELL_DEG)).alias("key"),
        "start_time", "lat", "lng")
    # Spark's size estimates leave out how many cells a place reaches, so neither side may be broadcast.
    links = first.hint("merge").join(second, "key").where(
        F.col("start_time").between(F.col("time"), F.col("time") + F.make_dt_interval(mins=F.lit(MAX_MINUTES)))
        & (haversine_km("from_lat", "from_lng", "lat", "lng") <= MAX_KM)
    ).select(_small_cell("time", "from_lat", "from_lng").alias("node"), _small_cell("start_time", "lat", "lng").alias("other"))
    links = links.where(F.col("node") != F.col("other")).distinct()
    return checkpointed(links.union(links.select("other", "node")).distinct())


def _components(links: DataFrame) -> DataFrame:
    """``cell`` and ``accident``, the smallest cell that links lead to, for every cell with a link.

    Each round takes the smallest label among the neighbours and then the
    label of that label, so chains shorten by more than one link a round.
    """
    labels = checkpointed(links.groupBy(F.col("node").alias("cell")).agg(F.min(F.least("node", "other")).alias("accident")))
    while True:
        near = links.join(labels, links["other"] == labels["cell"]).groupBy("node").agg(F.min("accident").alias("near"))
        lower = checkpointed(labels.join(near, F.col("cell") == F.col("node")).select(
            "cell", F.col("accident").alias("before"), F.least("accident", "near").alias("accident")))
        if lower.where(F.col("before") != F.col("accident")).isEmpty():
            return labels
        ends = lower.select(F.col("cell").alias("label"), F.col("accident").alias("end"))
        labels = checkpointed(lower.join(ends, F.col("accident") == F.col("label")).select(
            "cell", F.col("end").alias("accident")))
