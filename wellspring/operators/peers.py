"""Nearest areas by their water profile.

Areas with the same profile are folded into one point first. Points are then dealt into
boxes of similar size, cut where a bounded sample says that half of the points lie on either
side. A point looks for its neighbours in its own box; only if a box next to it begins nearer
than the last neighbour found, it looks there too. So the neighbours found are the true ones,
and no task compares more than a few boxes' points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.session import checkpoint_root

ACCESS_PROFILE = ["basic", "unimproved", "surface"]
SUPPLY_PROFILE = ["access_on_premises", "piped", "nonpiped"]
N_PEERS = 5
BOX_POINTS = 1000
SAMPLE_POINTS = 100_000


def mean_levels(df: DataFrame, measures: list[str]) -> DataFrame:
    """Per code the mean of each measure over its distinct values of every year.

    Codes without any value of a measure are left out.
    """
    values = df.groupBy("code", "year").agg(*[F.collect_set(m).alias(m) for m in measures])
    totals = {m: F.sum(F.aggregate(m, F.lit(0).cast("long"), lambda a, x: a + x)) for m in measures}
    means = values.groupBy("code").agg(*[F.try_divide(totals[m], F.sum(F.size(m))).alias(m) for m in measures])
    return means.dropna()


@dataclass
class Boxes:
    """Space cut in two again and again: ``cuts`` holds (dimension, value, low side, high
    side) per inner node, where a side below 0 is box ``-1 - side``."""

    cuts: list[tuple[int, float, int, int]] = field(default_factory=list)
    count: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, size: float) -> Boxes:
        """Boxes that hold about ``size`` points of the sample each."""
        boxes = cls()

        def split(points: np.ndarray) -> int:
            if len(points) > size:
                dimension = int(np.argmax(np.ptp(points, axis=0)))
                value = float(np.median(points[:, dimension]))
                low = points[:, dimension] <= value
                if low.all():
                    value = float(np.nextafter(value, -np.inf))
                    low = points[:, dimension] <= value
                if low.any() and not low.all():
                    node = len(boxes.cuts)
                    boxes.cuts.append((dimension, value, 0, 0))
                    boxes.cuts[node] = dimension, value, split(points[low]), split(points[~low])
                    return node
            boxes.count += 1
            return -boxes.count

        split(sample)
        return boxes

    def within(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (point, box) pair such that the box begins within ``radius`` of the point."""
        found = []
        waiting = [(0 if self.cuts else -1, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                found.append((rows, np.full(len(rows), -1 - node)))
            elif len(rows):
                dimension, value, low, high = self.cuts[node]
                at = points[rows, dimension]
                waiting += [(low, rows[at - radius[rows] <= value]), (high, rows[at + radius[rows] > value])]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _deal(boxes: Boxes, elsewhere: bool):
    """Rows with the boxes that a point has to look at: its own one, or (with a ``radius``)
    all others."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("profile"))
            row, box = boxes.within(points, np.zeros(len(points)))
            if elsewhere:
                own = box[np.argsort(row)]
                row, box = boxes.within(points, batch.column("radius").to_numpy())
                row, box = row[box != own[row]], box[box != own[row]]
            dealt = batch.select(["name", "profile"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(box, pa.int32()), *dealt.columns], ["box", "name", "profile"])

    return convert


def _nearest(n_peers: int):
    def search(asking: pa.Table, points: pa.Table) -> pa.Table:
        names, found = asking.column("name").combine_chunks(), {"name": [], "peer": [], "distance": []}
        if len(asking) and len(points):
            a, b = _matrix(asking.column("profile").combine_chunks()), _matrix(points.column("profile").combine_chunks())
            peers = points.column("name").combine_chunks()
            step = max(1, 2_000_000 // len(b))
            for start in range(0, len(a), step):
                block = names[start : start + step]
                distance = np.sqrt(sum((a[start : start + step, None, d] - b[None, :, d]) ** 2 for d in range(a.shape[1])))
                # A point finds itself too, so one more is taken.
                nearest = np.argsort(distance, axis=1)[:, : n_peers + 1]
                row = np.repeat(np.arange(len(block)), nearest.shape[1])
                found["name"].append(block.take(pa.array(row)))
                found["peer"].append(peers.take(pa.array(nearest.ravel())))
                found["distance"].append(pa.array(distance[row, nearest.ravel()]))
        types = {"name": pa.string(), "peer": pa.string(), "distance": pa.float64()}
        return pa.table({k: pa.chunked_array(found[k], t) for k, t in types.items()})

    return search


def _best(order: list[Column | str], n: int, *keys: str):
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return lambda df: df.withColumn("place", place).where(F.col("place") <= n).drop("place")


def nearest_peers(profiles: DataFrame, n_peers: int = N_PEERS, box_points: int = BOX_POINTS) -> DataFrame:
    """Each code's nearest others by Euclidean distance: ``code, peer, distance``.

    ``profiles`` has one row per ``code`` with an array of numbers, ``profile``. Of equally
    distant peers any may be chosen.
    """
    checkpoint_root(profiles.sparkSession)
    profiles = profiles.select("code", "profile").checkpoint()
    members = _best(["code"], n_peers + 1, "profile")(profiles).groupBy("profile").agg(F.sort_array(F.collect_list("code")).alias("members"))
    points = members.select(F.col("members")[0].alias("name"), "profile", "members").checkpoint()
    count = points.count()
    share = min(1.0, SAMPLE_POINTS / max(count, 1))
    sample = np.array([r[0] for r in points.select("profile").sample(share, seed=1).collect()])
    boxes = Boxes.fit(sample, box_points * share) if len(sample) else Boxes(count=1)

    dealt = "box int, name string, profile array<double>"
    found = "name string, peer string, distance double"
    at_home = points.mapInArrow(_deal(boxes, False), dealt).checkpoint()

    def search(asking: DataFrame) -> DataFrame:
        return asking.groupBy("box").cogroup(at_home.groupBy("box")).applyInArrow(_nearest(n_peers), found)

    near = search(at_home).checkpoint()
    reach = near.groupBy("name").agg(F.when(F.count("*") > n_peers, F.max("distance")).otherwise(float("inf")).alias("radius"))
    further = points.join(reach, "name").select("name", "profile", "radius").mapInArrow(_deal(boxes, True), dealt)
    best = _best(["distance"], n_peers + 1, "name")(near.union(search(further)))

    by_name = points.select(F.col("name").alias("peer"), "members")
    candidates = best.join(by_name, "peer").select("name", F.explode("members").alias("peer"), "distance")
    lists = _best(["distance", "peer"], n_peers + 1, "name")(candidates).groupBy("name").agg(F.sort_array(F.collect_list(F.struct("distance", "peer"))).alias("near"))
    peers = profiles.join(points.join(lists, "name").select("profile", "near"), "profile")
    others = F.slice(F.filter("near", lambda x: x["peer"] != F.col("code")), 1, n_peers)
    return peers.select("code", F.inline(others)).select("code", "peer", "distance")


def similar_areas(access: DataFrame, supply: DataFrame, n_peers: int = N_PEERS) -> DataFrame:
    """Each area's nearest peers by its mean levels of six measures of both tables."""
    levels = mean_levels(access, ACCESS_PROFILE).join(mean_levels(supply, SUPPLY_PROFILE), "code")
    return nearest_peers(levels.select("code", F.array(*ACCESS_PROFILE, *SUPPLY_PROFILE).alias("profile")), n_peers)
