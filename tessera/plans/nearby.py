"""Each restaurant site's nearest other site.

The search looks around every site within a radius that starts small and grows
fourfold until another site is found.  Sites lie in cells twice as wide as the
radius, so eight cells cover what is in reach.  The first radius is chosen by
how crowded the cells are.  A site that is still alone after a step is far
from all others, so however many sites a wide cell holds, only a few look for
company there, and no step compares many pairs.  Cells are cut from space, not
from the map, so the poles and the date line need no care.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize
from tessera.sources.files import read_table

EARTH_KM = 6371.0
GROWTH = 4
STEPS = 16  # from 2, the diameter of the unit sphere, down to about a centimetre
CROWD = 16  # mean number of sites that share a site's cell in the first step
BROADCAST_SITES = 50_000
_POINT = ["latitude", "longitude"]
_CELL = ["cx", "cy", "cz"]


def distinct_sites(sites: DataFrame) -> DataFrame:
    """Address and coordinates of every site on the map, once each."""
    on_map = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return sites.where(on_map).select("address", *_POINT).distinct()


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return F.asin(F.sqrt(F.least(F.lit(1.0), chord))) * (2 * EARTH_KM)


def _in_space() -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _cells(width: Column | float, shift: float = 0.0) -> list[Column]:
    return [F.floor((at - shift) / width).alias(name) for at, name in zip(_in_space(), _CELL)]


def _radius(step: int) -> float:
    return 2.0 * GROWTH**-step


def _first_step(points: DataFrame) -> int:
    """The widest radius at which few points share a cell."""
    steps = points.select(*_POINT, F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))).alias("step"))
    width = F.lit(4.0) * F.pow(F.lit(float(GROWTH)), -F.col("step"))
    crowds = steps.select("step", *_cells(width)).groupBy("step", *_CELL).agg(F.count("*").cast("double").alias("n"))
    shared = crowds.groupBy("step").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("mean")).collect()  # STEPS rows
    return min((r["step"] for r in shared if r["mean"] <= CROWD), default=STEPS - 1)


def _look_around(alone: DataFrame, points: DataFrame, radius: float, few: bool) -> DataFrame:
    """``alone`` with the nearest other point of the cells in reach, if any."""
    near = F.explode(F.array(F.lit(0), F.lit(1)))
    asked = alone.select(*[F.col(c).alias(f"own_{c}") for c in _POINT], *_cells(2 * radius, radius))
    for axis in _CELL:
        asked = asked.select("*", near.alias("next")).withColumn(axis, F.col(axis) + F.col("next")).drop("next")
    others = points.select("first", *_POINT, *_cells(2 * radius))
    met = others.join(F.broadcast(asked) if few else asked, _CELL)
    met = met.where((F.col("latitude") != F.col("own_latitude")) | (F.col("longitude") != F.col("own_longitude")))
    km = distance_km(F.col("own_latitude"), F.col("own_longitude"), F.col("latitude"), F.col("longitude"))
    # Distances less than a micrometre apart differ by rounding only and count as equal.
    best = F.min(F.struct(F.round(km, 9), F.col("first").alias("near"), km.alias("km")))
    nearest = met.groupBy(*[F.col(f"own_{c}").alias(c) for c in _POINT]).agg(best.alias("best"))
    return alone.drop("near", "km").join(nearest, _POINT, "left").select(*alone.columns[:4], "best.near", "best.km")


def nearest_sites(sites: DataFrame) -> DataFrame:
    """One row per distinct site with the nearest other one.

    ``sites`` has ``address``, ``latitude`` and ``longitude``; rows without
    valid coordinates take no part.  Different sites at one point are at
    distance 0; among equally near sites the smallest address counts.
    ``nearest_address`` and ``distance_km`` are null for an only site."""
    sites = materialize(distinct_sites(sites))
    points = materialize(sites.groupBy(*_POINT).agg(F.min("address").alias("first"), F.count("*").alias("sites")))
    shared = points.where("sites > 1")
    second = sites.join(shared, _POINT).where(F.col("address") > F.col("first")).groupBy(*_POINT).agg(F.min("address").alias("near"))
    found = [shared.join(second, _POINT, "left").withColumn("km", F.lit(0.0))]
    alone = points.where("sites = 1")
    for step in range(_first_step(points), -1, -1):
        left = alone.count()
        if not left:
            break
        reach = 0.99 * _radius(step)
        seen = materialize(_look_around(alone, points, _radius(step), left <= BROADCAST_SITES))
        settled = F.lit(True) if step == 0 else F.coalesce(F.col("km") <= 2 * EARTH_KM * math.asin(min(1.0, reach / 2)), F.lit(False))
        found.append(seen.where(settled))
        alone = seen.where(~settled)
    return _attach(sites, found)


def _attach(sites: DataFrame, found: Sequence[DataFrame]) -> DataFrame:
    answers = found[0]
    for more in found[1:]:
        answers = answers.unionByName(more)
    shares_point = (F.col("sites") > 1) & (F.col("address") != F.col("first"))
    return sites.join(answers, _POINT).select(
        "address",
        *_POINT,
        F.when(shares_point, F.col("first")).otherwise(F.col("near")).alias("nearest_address"),
        F.col("km").alias("distance_km"),
    )


def store_nearest_site(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_sites(read_table(spark, folder, "store_sites"))


# SQL (DuckDB dialect) over a view ``store_sites``; compares all pairs.

NEAREST_SITE_SQL = """
WITH sites AS (
    SELECT DISTINCT address, latitude, longitude FROM store_sites
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
    SELECT a.address, a.latitude, a.longitude, b.address AS other,
        2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
    FROM sites a LEFT JOIN sites b
    ON a.address != b.address OR a.latitude != b.latitude OR a.longitude != b.longitude
)
SELECT address, latitude, longitude, other AS nearest_address, km AS distance_km FROM pairs
QUALIFY row_number() OVER (PARTITION BY address, latitude, longitude ORDER BY round(km, 9), other) = 1
"""
