"""Accident hotspots on a fixed grid of equal hexagons, year by year.

Cells never move, so a place can be followed over the years, which clusters
fitted anew each time don't allow.  The grid lies on an equal-area map: every
cell covers the same ground wherever it is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.geo import EARTH_RADIUS_KM

# The latitude at which the map keeps shapes, in the middle of the area that the incidents cover.
TRUE_LATITUDE = math.radians(38)
X_SCALE = EARTH_RADIUS_KM * math.cos(TRUE_LATITUDE)
Y_SCALE = EARTH_RADIUS_KM / math.cos(TRUE_LATITUDE)


def hexagon_of(lat: Column, lng: Column, spacing_km: float = 5.0) -> Column:
    """``struct(q, r)`` of the cell whose centre is nearest; centres are ``spacing_km`` apart.

    ``r`` counts rows to the north and ``q`` cells along a row, each row half
    a cell farther east than the one before.
    """
    r = F.lit(Y_SCALE) * F.sin(F.radians(lat)) / F.lit(spacing_km * math.sqrt(3) / 2)
    q = F.lit(X_SCALE) * F.radians(lng) / F.lit(spacing_km) - r / 2
    # The three axes sum to zero; after rounding, the one that moved most is set right by the others.
    near_q, near_r, near_s = F.round(q), F.round(r), F.round(-q - r)
    off_q, off_r, off_s = F.abs(near_q - q), F.abs(near_r - r), F.abs(near_s + q + r)
    return F.struct(
        F.when((off_q > off_r) & (off_q > off_s), -near_r - near_s).otherwise(near_q).cast("int").alias("q"),
        F.when((off_r >= off_q) & (off_r > off_s), -near_q - near_s).otherwise(near_r).cast("int").alias("r"),
    )


def hexagon_centre(q: Column, r: Column, spacing_km: float = 5.0) -> tuple[Column, Column]:
    """Latitude and longitude of a cell's centre in degrees."""
    height = r * F.lit(spacing_km * math.sqrt(3) / 2 / Y_SCALE)
    # A cell at a pole can have its centre beyond it.
    lat = F.degrees(F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), height))))
    return lat, F.degrees((q + r / 2) * F.lit(spacing_km / X_SCALE))


def hexagon_trend(incidents: DataFrame, min_accidents: int = 30, spacing_km: float = 5.0) -> DataFrame:
    """One row per hotspot cell and year, from the first to the last year of all incidents.

    A hotspot has at least ``min_accidents`` over all years.  ``share`` is
    the cell's part of all accidents of the year, which more complete
    reporting doesn't raise, and ``share_change`` its difference from the
    year before (NULL in the first year).  Incidents without a place or year
    take no part; a table without others gives no rows.
    """
    placed = incidents.where(F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("year").isNotNull())
    counts = placed.groupBy(hexagon_of(F.col("lat"), F.col("lng"), spacing_km).alias("cell"), "year").agg(
        F.count("*").alias("n"))

    def by_year(name: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias(name)

    cells = counts.groupBy("cell").agg(F.sum("n").alias("all_years"), by_year("here")).where(
        F.col("all_years") >= min_accidents)
    # A single row: the number of incidents of each year.
    totals = placed.groupBy("year").agg(F.count("*").alias("n")).agg(
        F.min("year").alias("first"), F.max("year").alias("last"), by_year("everywhere"))

    def accidents(year: Column) -> Column:
        return F.coalesce(F.try_element_at("here", year), F.lit(0).cast("bigint"))

    def share(year: Column) -> Column:
        return F.coalesce(accidents(year) / F.try_element_at("everywhere", year), F.lit(0.0))

    year = F.col("year")
    lat, lng = hexagon_centre(F.col("cell.q"), F.col("cell.r"), spacing_km)
    return (
        cells.crossJoin(F.broadcast(totals)).withColumn("year", F.explode(F.sequence("first", "last")))
        .select(
            "cell.q", "cell.r", "year", lat.alias("lat"), lng.alias("lng"), accidents(year).alias("accidents"),
            share(year).alias("share"),
            F.when(year > F.col("first"), share(year) - share(year - 1)).alias("share_change"),
        )
    )
