"""The nearest other breweries of every brewery, on a sphere.

The earth is cut into cells that hold about equally many places, however
crowded a region is.  Each place first searches its own cell, which bounds how
far away its nearest ones can be, and then only the cells that reach into that
distance.  Everything is measured between points in space, so the date line and
the poles need no care.

Breweries at one place count as one place with its least ids, since no other
ids there can be among the first.  A place of any popularity is one row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.session import ship_package
from tapline.sources.staging import staged

RADIUS_M = 6_371_000
PLACES_PER_CELL, MAX_CELLS = 1500, 1 << 14
#: Places per cell from which the cells' borders are drawn.
SAMPLED_PER_CELL = 32
#: Places that look for neighbours at a time.
BLOCK = 512
#: Distances are rounded to metres; this much covers the rounding of two of them.
METRE = 1.01 / RADIUS_M
PLAIN_NUMBER = r"^-?[0-9]+(?:\.[0-9]+)?\z"


@dataclass(frozen=True)
class Cells:
    """Boxes in space, found by halving: a node's axis and border, the children of node n at 2n and 2n + 1."""

    axis: np.ndarray
    border: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def find(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.ones(len(points), np.int64)
        while len(node) and node[0] < len(self.axis):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.border[node])
        return node - len(self.axis)

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(point, cell) for every cell that comes as near to a point as its ``reach``."""
        apart = sum(np.maximum(np.maximum(self.low[:, a] - points[:, a, None], points[:, a, None]
                                          - self.high[:, a]), 0) ** 2 for a in range(3))
        return np.nonzero(apart <= (reach ** 2)[:, None])


def cut_cells(sample: np.ndarray, depth: int) -> Cells:
    """2 ** depth cells that hold equal shares of ``sample``."""
    count = 1 << depth
    axis, border = np.zeros(count, np.int64), np.zeros(count)
    boxes = {1: (np.full(3, -1.001), np.full(3, 1.001), sample)}
    for node in range(1, count):
        low, high, rows = boxes.pop(node)
        spread = np.ptp(rows, axis=0) if len(rows) else high - low
        at = int(spread.argmax())
        middle = float(np.median(rows[:, at])) if len(rows) else (low[at] + high[at]) / 2
        axis[node], border[node] = at, middle
        below, above = high.copy(), low.copy()
        below[at] = above[at] = middle
        boxes[2 * node] = low, below, rows[rows[:, at] <= middle]
        boxes[2 * node + 1] = above, high, rows[rows[:, at] > middle]
    boxes = [boxes[n] for n in range(count, 2 * count)]
    return Cells(axis, border, np.array([b[0] for b in boxes]), np.array([b[1] for b in boxes]))


def nearest_ids(points: np.ndarray, others: np.ndarray, ids: list[list[str]], count: int
                ) -> list[list[tuple[int, str]]]:
    """The first ``count`` (metres, id) of each point among ``others``, which hold ``ids``."""
    found = []
    for i in range(0, len(points), BLOCK):
        chord = np.sqrt(sum((points[i:i + BLOCK, a, None] - others[:, a]) ** 2 for a in range(3)))
        # Every place has an id, so the first ``count`` places and those level with them suffice.
        last = min(count, len(others)) - 1
        limit = np.partition(chord, last, axis=1)[:, last] + METRE
        for row, most in zip(chord, limit):
            near = np.flatnonzero(row <= most)
            metres = np.floor(2 * RADIUS_M * np.arcsin(np.minimum(row[near] / 2, 1)) + 0.5)
            found.append(sorted((int(m), name) for m, p in zip(metres, near) for name in ids[p])[:count])
    return found


def _points(rows: pd.DataFrame) -> np.ndarray:
    """Points on the unit sphere."""
    lat, lon = np.radians(rows["lat"].to_numpy()), np.radians(rows["lon"].to_numpy())
    return np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]


def current_places(listings: DataFrame) -> DataFrame:
    """(id, lat, lon) by the latest row of each id that has a place.

    Latitude and longitude have to be plain decimals within their ranges.  Ties
    go to the greatest run_id, then latitude, then longitude.
    """
    number = lambda c: F.when(F.col(c).rlike(PLAIN_NUMBER), F.col(c).cast("double"))
    rows = listings.select("id", "ingest_ts", "run_id", number("latitude").alias("lat"),
                           number("longitude").alias("lon"))
    return rows.where("id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180").groupBy("id").agg(
        F.max(F.struct("ingest_ts", "run_id", "lat", "lon")).alias("last")).select("id", "last.lat", "last.lon")


def nearest_breweries(places: DataFrame, count: int = 5, per_cell: int = PLACES_PER_CELL) -> DataFrame:
    """(id, rank, neighbour, distance_m) of the ``count`` nearest other ids of each id.

    ``places`` has one row per id with lat and lon.  Distances are great-circle
    distances in whole metres, and equal ones are ordered by id.  An id has fewer
    neighbours only if there are fewer other ids.  ``per_cell`` places share a cell.
    """
    spark = places.sparkSession
    ship_package(spark)
    places, most = staged(places, "places"), count + 1  # one more, since a place finds itself
    kept = places.withColumn("turn", F.expr("row_number() OVER (PARTITION BY lat, lon ORDER BY id)")).where(
        f"turn <= {most}")
    spots = staged(kept.groupBy("lat", "lon").agg(F.sort_array(F.collect_list("id")).alias("ids")), "spots")
    total = spots.count()
    depth = min(MAX_CELLS, max(1, total // per_cell)).bit_length() - 1
    # At most MAX_CELLS * SAMPLED_PER_CELL rows of two numbers.
    sample = spots.select("lat", "lon").orderBy(F.xxhash64("lat", "lon")).limit(SAMPLED_PER_CELL << depth).toPandas()
    cells = cut_cells(_points(sample), depth)

    @F.pandas_udf("int")
    def cell(lat: pd.Series, lon: pd.Series) -> pd.Series:
        return pd.Series(cells.find(_points(pd.DataFrame({"lat": lat, "lon": lon}))).astype(np.int32))

    spots = staged(spots.withColumn("cell", cell("lat", "lon")), "spots-in-cells", replaces=spots)
    found_type = "array<struct<distance_m: bigint, id: string>>"

    def at_home(rows: pd.DataFrame) -> pd.DataFrame:
        """The nearest in a place's own cell, and the other cells that may hold nearer ones."""
        points, ids = _points(rows), [list(x) for x in rows["ids"]]
        found = nearest_ids(points, points, ids, most)
        # A chord is shorter than its arc, so the distance in metres bounds it too.
        reach = np.array([f[-1][0] / RADIUS_M + METRE if len(f) == most else 3.0 for f in found])
        asks: list[list[int]] = [[] for _ in found]
        for i in range(0, len(points), BLOCK):
            for row, other in zip(*cells.within(points[i:i + BLOCK], reach[i:i + BLOCK])):
                if other != rows["cell"].iat[0]:
                    asks[i + row].append(int(other))
        return pd.DataFrame({"lat": rows["lat"], "lon": rows["lon"], "asks": asks, "found": [
            [{"distance_m": m, "id": name} for m, name in f] for f in found]})

    home = staged(spots.groupBy("cell").applyInPandas(
        at_home, f"lat double, lon double, asks array<int>, found {found_type}"), "nearest-at-home")

    def next_door(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(rows):
            return pd.DataFrame({"lat": [], "lon": [], "found": pd.Series(dtype=object)})
        found = nearest_ids(_points(asking), _points(rows), [list(x) for x in rows["ids"]], most)
        return pd.DataFrame({"lat": asking["lat"], "lon": asking["lon"], "found": [
            [{"distance_m": m, "id": name} for m, name in f] for f in found]})

    asking = home.select("lat", "lon", F.explode("asks").alias("cell"))
    away = asking.groupBy("cell").cogroup(spots.groupBy("cell")).applyInPandas(
        next_door, f"lat double, lon double, found {found_type}")
    # A place gets one short list from each cell that it asked.
    nearest = home.select("lat", "lon", "found").unionByName(away).groupBy("lat", "lon").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, most).alias("found"))
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("own")), 1, count)
    return places.withColumnRenamed("id", "own").join(nearest, ["lat", "lon"]).select(
        "own", F.posexplode(others)).select(
        F.col("own").alias("id"), (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("col.id").alias("neighbour"), F.col("col.distance_m").alias("distance_m"))
