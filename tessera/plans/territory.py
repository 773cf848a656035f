"""The area that the restaurants of a state cover."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.reduce import reduce_groups
from tessera.sources.files import read_table

EARTH_KM = 6371.0088

Outline = list[list[float]]


def outline(points: Outline) -> Outline:
    """The corners of the smallest convex shape around points, counter-
    clockwise from the one farthest west; points on its edges are left out."""
    points = sorted({(x, y) for x, y in points})
    if len(points) < 3:
        return [list(p) for p in points]

    def side(way: list[tuple[float, float]]) -> list[tuple[float, float]]:
        found: list[tuple[float, float]] = []
        for p in way:
            while len(found) > 1:
                (ax, ay), (bx, by) = found[-2:]
                if (bx - ax) * (p[1] - ay) > (by - ay) * (p[0] - ax):
                    break
                found.pop()
            found.append(p)
        return found[:-1]

    return [list(p) for p in side(points) + side(points[::-1])]


def _add(known: Outline, rows: pd.DataFrame) -> Outline:
    return outline(known + rows.to_numpy().tolist())


def state_outlines(sites: DataFrame) -> DataFrame:
    """Per state (as written): ``sites`` with known coordinates, repeated rows
    counted once, the ``outline`` around them (longitude and latitude of its
    corners) and its area in square kilometres, taken between the same
    corners on an equal-area map.

    The outline is an aggregate of our own: an outline of outlines is that
    of all their points, so tasks reduce their own sites and only corners
    are shuffled."""
    known = sites.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).distinct()
    places = known.select("state", "longitude", "latitude")
    found = reduce_groups(places, ["state"], list, _add, lambda a, b: outline(a + b), "outline array<array<double>>")
    counts = known.groupBy(F.col("state").alias("of_state")).agg(F.count(F.lit(1)).alias("sites"))
    flat = F.transform("outline", lambda p: F.struct(F.radians(p[0]).alias("x"), F.sin(F.radians(p[1])).alias("y")))
    turned = F.concat(F.slice(flat, 2, 1_000_000), F.slice(flat, 1, 1))
    cross = F.zip_with(flat, turned, lambda a, b: a["x"] * b["y"] - b["x"] * a["y"])
    area = F.aggregate(cross, F.lit(0.0), lambda total, x: total + x) / 2 * EARTH_KM**2
    return found.join(counts, F.col("state").eqNullSafe(F.col("of_state"))).select(
        "state", "sites", "outline", F.greatest(area, F.lit(0.0)).alias("square_km")
    )


def store_state_outlines(spark: SparkSession, folder: str) -> DataFrame:
    return state_outlines(read_table(spark, folder, "store_sites"))
