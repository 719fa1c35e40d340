"""Exact neighbours of all points in large point sets, block by block.

Points are placed by halving their space again and again, as a sample of each
group suggests: those of a cell lie near each other and share blocks of bounded size.
A point's own block bounds its k-distance from above.  By the triangle
inequality, the distances of two blocks to a pivot tell how far apart the
blocks are at least, so a block meets only those that can hold neighbours of
its points.

Blocks meet their near blocks as a stream: their own points come first and stay,
the others pass by a few thousand at a time.  Blocks that share a task share
the stream too, so that a point is not sent to each of them.  Within a task, both
sides are cut into small boxes, and a box only looks into those that can hold
neighbours of its points.  No point set is gathered in one task, whatever its
size, and neighbours are only written out where a caller asks for them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.functions.distances import DECIMALS, neighbour_cut, pairwise
from callsift.session import Scratch, materialize

BLOCK_SIZE, MAX_BLOCK_SIZE = 1024, 4096
#: Points that an area meets at a time, at least, and points of a leaf, within which distances are worked out.
PASSING, LEAF = 16384, 64
#: Into how many areas, tasks of several blocks, large point sets are cut at least, and how many neighbours an area keeps at most.
AREAS, AREA_NEIGHBOURS = 64, 2**23
#: Blocks of an area, at least: smaller ones would meet the same points too often.
AREA_BLOCKS = 8
#: Points of a group to measure distances to, points that show how to cut the group into cells, and how often it is halved at most.
PIVOTS, SAMPLE, CUTS = 12, 4096, 8
#: Distances for which the triangle inequality holds; with others, a block meets all of its group.
TRIANGULAR = ("euclid", "manhattan")
#: Allows for rounded distances.
SLACK = 1e-7
#: Allows for squared distances that come from a product of matrices, as a share of the squared lengths.
ROUNDING = 1e-12
POINT = "grp long, blk long, uid long, w long, features array<double>"
EDGE = "uid long, nbr long, w_nbr long, dist double, rank long, k_dist double"


def block_size_for(k: int) -> int:
    """Blocks hold enough points beyond k to bound a k-distance closely."""
    return max(BLOCK_SIZE, min(MAX_BLOCK_SIZE, 2 * k))


def _distance(a: Column, b: Column, metric: str) -> Column:
    terms = F.zip_with(a, b, lambda x, y: (x - y) * (x - y) if metric == "euclid" else F.abs(x - y))
    total = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    return F.sqrt(total) if metric == "euclid" else total


@F.udf(T.StructType([T.StructField("axes", T.ArrayType(T.IntegerType())), T.StructField("ats", T.ArrayType(T.DoubleType()))]))
def halvings(sample):
    """Where to halve a point set again and again: for each node of a binary tree, level by level, an axis and the value it is cut at."""
    levels = min(CUTS, max(0, int(np.log2(max(1, len(sample) / 16)))))
    nodes, axes, ats = [np.array(sample, float).reshape(len(sample), -1)], [], []
    for _ in range(2**levels - 1):
        x = nodes.pop(0)
        axis, at = 0, 0.0
        if x.size:
            axis = int(np.argmax(x.std(axis=0)))
            values = np.sort(x[:, axis])
            # Many points can share a value: it falls to the side that leaves the halves more even.
            at = values[len(values) // 2]
            below = np.searchsorted(values, at)
            if below and np.searchsorted(values, at, "right") - len(values) / 2 > len(values) / 2 - below:
                at = values[below - 1]
            nodes += [x[x[:, axis] <= at], x[x[:, axis] > at]]
        else:
            nodes += [x, x]
        axes.append(axis)
        ats.append(float(at))
    return axes, ats


def placed(uniq: DataFrame, group_cols: list[str], metric: str, block_size: int) -> DataFrame:
    """Points with the numbers of their group and block, and ``reach``, their distances to the group's pivots."""
    order = Window.partitionBy(*group_cols).orderBy(F.xxhash64("uid"), "uid")
    pivots = (uniq.select(*group_cols, "features", F.row_number().over(order).alias("_n")).where(F.col("_n") <= SAMPLE)
              .groupBy(*group_cols).agg(F.sort_array(F.collect_list(F.struct("_n", "features")))["features"].alias("_sample"))
              .select(*group_cols, F.slice("_sample", 1, PIVOTS).alias("_pivots"), halvings("_sample").alias("_halvings")))
    pivots = materialize(pivots)
    # One row for each group; blocks are numbered on from group to group.
    sizes = uniq.groupBy(*group_cols).agg((F.ceil(F.count(F.lit(1)) / F.lit(block_size)) + 1).alias("_blocks"))
    first = (F.sum("_blocks").over(Window.orderBy(*group_cols)) - F.col("_blocks")).cast("long")
    groups = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in group_cols]
    known = pivots.alias("p").join(sizes.withColumn("grp", first).alias("s"), reduce(lambda a, b: a & b, groups)).select("p.*", "grp")
    same = reduce(lambda a, b: a & b, [F.col(f"u.{c}").eqNullSafe(F.col(f"k.{c}")) for c in group_cols])
    # Stored points can be small as files but are never small as rows: it is the groups that go to every task.
    points = uniq.alias("u").join(F.broadcast(known).alias("k"), same).select("grp", "uid", "w", "features", "_pivots", "_halvings")
    reach = (F.transform("_pivots", lambda p: _distance(F.col("features"), p, metric)) if metric in TRIANGULAR
             else F.array().cast("array<double>"))
    points = points.withColumn("reach", reach).drop("_pivots")
    above = lambda node: F.get("features", F.get("_halvings.axes", node - 1)) > F.get("_halvings.ats", node - 1)
    cell = F.aggregate(F.sequence(F.lit(1), F.lit(CUTS)), F.lit(1), lambda node, _: F.when(node > F.size("_halvings.axes"), node)
                       .otherwise(2 * node + F.when(above(node), 1).otherwise(0)))
    points = points.withColumn("_cell", cell).drop("_halvings")
    cells = points.groupBy("grp", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("grp").orderBy("_cell")) - F.col("_n")
    # Small cells share a block with the next ones; large ones fill several.
    blk = F.col("grp") + F.floor((F.col("_before") + F.pmod(F.xxhash64("uid"), F.col("_n"))) / F.lit(block_size))
    return (points.join(cells.withColumn("_before", before), ["grp", "_cell"])
            .select("grp", blk.cast("long").alias("blk"), "uid", "w", "features", "reach"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def bounded(points: DataFrame, parts: int, k: int, metric: str, ties: str) -> DataFrame:
    """Add ``bound``: a point's k-distance within its own block, infinite if the block is too small."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        x = _matrix(block["features"])
        cut, count = neighbour_cut(pairwise(x, x, metric), block["w"].to_numpy(np.int64), k, ties, with_counts=True)
        return block.assign(bound=np.where(count >= k, cut, np.inf))
    return points.repartition(parts, "blk").groupBy("blk").applyInPandas(run, f"{POINT}, bound double")


def extents_of(points: DataFrame) -> DataFrame:
    """(grp, blk, low0, high0, ...): how near and how far from each pivot the points of a block lie."""
    at = lambda i: F.get("reach", F.lit(i))
    return points.groupBy("grp", "blk").agg(*[f(at(i)).alias(f"{name}{i}") for i in range(PIVOTS) for name, f in (("low", F.min), ("high", F.max))])


def near_blocks(extents: DataFrame, points: DataFrame, bound: str) -> DataFrame:
    """(one, other): which other blocks, its own included, can hold points within the bounds of a block's points."""
    extents = extents.join(points.groupBy("blk").agg(F.max(bound).alias("bound")), "blk").select("grp", "blk", "bound", *extents.columns[2:])
    one, other = (extents.select("grp", *[F.col(c).alias(f"{side}_{c}") for c in extents.columns[1:]]) for side in ("one", "other"))
    gaps = [F.greatest(F.col(f"one_low{i}") - F.col(f"other_high{i}"), F.col(f"other_low{i}") - F.col(f"one_high{i}")) for i in range(PIVOTS)]
    gap = F.greatest(F.lit(0.0), *gaps)
    return one.join(other, "grp").where(gap <= F.col("one_bound") + SLACK).select(F.col("one_blk").alias("one"), F.col("other_blk").alias("other"))


def _box_gaps(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray, metric: str) -> np.ndarray:
    """How far the points of each box are at least from those of each other one; 0 where the distance gives no bound."""
    total = np.zeros((len(low), len(other_low)))
    if metric in TRIANGULAR:
        for j in range(low.shape[1]):
            gap = np.maximum(np.maximum(low[:, j, None] - other_high[None, :, j], other_low[None, :, j] - high[:, j, None]), 0)
            total += gap * gap if metric == "euclid" else gap
    return np.sqrt(total) if metric == "euclid" else total


class Leaves:
    """Points in an order that keeps near ones together, cut into small boxes."""

    def __init__(self, x: np.ndarray):
        todo, order = [np.arange(len(x))], []
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                order.append(rows)
                continue
            axis, half = int(np.argmax(x[rows].std(axis=0))), len(rows) // 2
            rows = rows[np.argpartition(x[rows, axis], half)]
            todo += [rows[half:], rows[:half]]
        self.order = np.concatenate(order)
        self.ends = np.cumsum([len(rows) for rows in order])
        self.starts = self.ends - [len(rows) for rows in order]
        x = x[self.order]
        self.low, self.high = np.minimum.reduceat(x, self.starts), np.maximum.reduceat(x, self.starts)


def close_pairs(x: np.ndarray, others: np.ndarray, within: np.ndarray, metric: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of x, row of others, distance) of all pairs that differ and are no farther apart than the row of x allows, by row of x."""
    if metric != "euclid":
        d = pairwise(x, others, metric)
        rows, at = np.nonzero((d > 0) & (d <= within[:, None]))
        return rows, at, d[rows, at]
    # A product of matrices finds the pairs that may be close; only their distances are worked out in full.
    middle = x.mean(axis=0)
    q, c = x - middle, others - middle
    q2, c2 = (q * q).sum(axis=1), (c * c).sum(axis=1)
    reach = np.where(within >= 0, within + SLACK, 0) ** 2 + ROUNDING * (q2 + c2.max())
    rows, at = np.nonzero(q @ (-2 * c.T) + c2 <= (reach - q2)[:, None])
    total = np.zeros(len(rows))
    for j in range(x.shape[1]):
        diff = x[rows, j] - others[at, j]
        total += diff * diff
    d = np.round(np.sqrt(total), DECIMALS)
    close = (d > 0) & (d <= within[rows])
    return rows[close], at[close], d[close]


def routes(near: DataFrame, together: int) -> DataFrame:
    """(area, blk): which blocks an area, so many blocks in a row, has to meet."""
    return near.select(F.floor(F.col("one") / F.lit(together)).alias("area"), F.col("other").alias("blk")).distinct()


def meet(points: DataFrame, near: DataFrame, parts: int, together: int, visitor: Callable[[pd.DataFrame], Visitor], schema: str) -> DataFrame:
    """What the visitors return after each has met its own points and those near them.

    Several blocks share a task, an area, so that a point is sent once to
    all of them.
    """
    offers = (points.join(routes(near, together), "blk")
              .where(F.col("area") != F.floor(F.col("blk") / F.lit(together))).withColumn("passes", F.lit(True)))
    own = points.withColumn("area", F.floor(F.col("blk") / F.lit(together))).withColumn("passes", F.lit(False))

    def parted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The rows in pieces of one area, group and role each."""
        held, size, last = [], 0, None
        for frame in frames:
            role = frame[["area", "passes", "grp"]].to_numpy(np.int64)
            cuts = [0, *(np.flatnonzero((role[1:] != role[:-1]).any(axis=1)) + 1), len(frame)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if held and (tuple(role[start]) != last or size >= PASSING):
                    yield pd.concat(held, ignore_index=True)
                    held, size = [], 0
                held.append(frame.iloc[start:end])
                size, last = size + end - start, tuple(role[start])
        if held:
            yield pd.concat(held, ignore_index=True)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = parted(frames)
        piece = next(pieces, None)
        while piece is not None:
            area, groups = piece["area"].iloc[0], {}
            while piece is not None and piece["area"].iloc[0] == area and not piece["passes"].iloc[0]:
                groups.setdefault(piece["grp"].iloc[0], []).append(piece.drop(columns=["area", "passes"]))
                piece = next(pieces, None)
            visitors = {grp: visitor(pd.concat(own, ignore_index=True)) for grp, own in groups.items()}
            del groups
            for one in visitors.values():
                one.meet(one.own)
            while piece is not None and piece["area"].iloc[0] == area:
                visitors[piece["grp"].iloc[0]].meet(piece)
                piece = next(pieces, None)
            while visitors:
                yield visitors.popitem()[1].result()

    # The number of parts is given, as little data can be much work.
    return (own.unionByName(offers).repartition(2 * -(-parts // together), "area")
            .sortWithinPartitions("area", "passes", "blk").mapInPandas(run, schema))


class Visitor:
    """The points of one group in an area, which look at others that pass within ``within`` of them."""

    def __init__(self, own: pd.DataFrame, within: str, metric: str):
        x = _matrix(own["features"])
        self.leaves, self.metric = Leaves(x), metric
        self.own, self.x = own.iloc[self.leaves.order].reset_index(drop=True), x[self.leaves.order]
        self.within = self.own[within].to_numpy(copy=True)

    def meet(self, others: pd.DataFrame) -> None:
        x = _matrix(others["features"])
        leaves = Leaves(x)
        x = x[leaves.order]
        values = {c: others[c].to_numpy()[leaves.order] for c in others.columns if c != "features"}
        for start in range(0, len(self.leaves.starts), LEAF):
            some = slice(start, start + LEAF)
            gaps = _box_gaps(self.leaves.low[some], self.leaves.high[some], leaves.low, leaves.high, self.metric)
            for leaf, gap in enumerate(gaps, start):
                rows = slice(self.leaves.starts[leaf], self.leaves.ends[leaf])
                # The nearest boxes come first, as they show how far to look.
                near = np.argsort(gap, kind="stable")
                at, step = 0, self.first_boxes()
                while at < len(near):
                    # Points whose neighbours are all nearer than the next box are done.
                    who = np.flatnonzero(self.within[rows] + SLACK >= gap[near[at]])
                    if not len(who):
                        break
                    within = self.within[rows][who]
                    boxes = near[at:at + step]
                    boxes = boxes[gap[boxes] <= within.max() + SLACK]
                    found = np.concatenate([np.arange(leaves.starts[b], leaves.ends[b]) for b in boxes])
                    own, other, d = close_pairs(self.x[rows][who], x[found], within, self.metric)
                    if len(own):
                        self.add(rows, who[own], {c: v[found[other]] for c, v in values.items()}, d)
                    at, step = at + step, 2 * step

    def first_boxes(self) -> int:
        """How many boxes to look into at first."""
        return 8

    def add(self, rows: slice, own: np.ndarray, others: dict[str, np.ndarray], d: np.ndarray) -> None:
        """Take in pairs: places of own points among ``rows``, ascending, the points that they see, and their distances."""
        raise NotImplementedError

    def result(self) -> pd.DataFrame:
        raise NotImplementedError


class Nearest(Visitor):
    """The k-neighbourhoods of own points among all that have passed."""

    #: Whether to keep the numbers and weights of neighbours, too.
    named = True

    def __init__(self, own: pd.DataFrame, k: int, metric: str, ties: str):
        super().__init__(own, "bound", metric)
        self.k, self.ties = k, ties
        # For each leaf's points, distances in ascending order, filled up with infinity, then numbers and weights.
        self.kept = {}

    def first_boxes(self) -> int:
        return max(4, 2 * self.k // LEAF)

    def add(self, rows: slice, own: np.ndarray, others: dict[str, np.ndarray], d: np.ndarray) -> None:
        size = rows.stop - rows.start
        counts = np.bincount(own, minlength=size)
        place = np.arange(len(own)) - (np.cumsum(counts) - counts)[own]

        def table(values: np.ndarray, empty: float) -> np.ndarray:
            filled = np.full((size, counts.max()), empty, values.dtype)
            filled[own, place] = values
            return filled

        tables = [table(d, np.inf)]
        if self.named or self.ties == "points":
            tables += [table(others["uid"], 0), table(others["w"], 0)]
        if rows.start in self.kept:
            tables = [np.concatenate(pair, axis=1) for pair in zip(self.kept[rows.start], tables)]
        if len(tables) == 1:
            d = np.sort(tables[0], axis=1)
        else:
            order = np.argsort(tables[0], axis=1, kind="stable")
            d, uid, w = (np.take_along_axis(t, order, 1) for t in tables)
        if self.ties == "distinct":
            number = self.ranks(d)
            kept = np.isfinite(d) & (number <= self.k)
            full = np.where(kept, number, 0).max(axis=1) >= self.k
        else:
            nearer = np.where(self.starts(d), np.cumsum(w, axis=1) - w, 0)
            kept = np.isfinite(d) & (np.maximum.accumulate(nearer, axis=1) < self.k)
            full = np.where(kept, w, 0).sum(axis=1) >= self.k
        d[~kept] = np.inf
        # Whoever has k neighbours needs none beyond them.
        self.within[rows][full] = np.where(kept, d, -np.inf).max(axis=1)[full]
        width = int(kept.sum(axis=1).max())
        self.kept[rows.start] = [t[:, :width].copy() for t in ([d] if len(tables) == 1 else [d, uid, w])]

    @staticmethod
    def starts(d: np.ndarray) -> np.ndarray:
        new = np.ones(d.shape, bool)
        new[:, 1:] = d[:, 1:] != d[:, :-1]
        return new

    def ranks(self, d: np.ndarray) -> np.ndarray:
        return np.cumsum(self.starts(d), axis=1)


def _farthest(d: np.ndarray) -> np.ndarray:
    """The largest finite distance of each row; -inf without any."""
    return np.where(np.isfinite(d), d, -np.inf).max(axis=1, initial=-np.inf)


class Distances(Nearest):
    """The k-distance of each point; -inf for a point without neighbours."""

    named = False

    def result(self) -> pd.DataFrame:
        k_dist = np.full(len(self.own), -np.inf)
        for start, (d, *_) in self.kept.items():
            k_dist[start:start + len(d)] = _farthest(d)
        return self.own.assign(k_dist=k_dist).drop(columns="bound")


class Edges(Nearest):
    """The neighbours of each point."""

    def result(self) -> pd.DataFrame:
        uids, found = self.own["uid"].to_numpy(), []
        for start, (d, uid, w) in self.kept.items():
            at = np.nonzero(np.isfinite(d))
            found.append(pd.DataFrame({"uid": uids[start + at[0]], "nbr": uid[at], "w_nbr": w[at], "dist": d[at],
                                       "rank": self.ranks(d)[at], "k_dist": _farthest(d)[at[0]]}))
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame(columns=["uid", "nbr", "w_nbr", "dist", "rank", "k_dist"])


class Mean(Visitor):
    """Weighted mean of a value over each point's neighbourhood."""

    def __init__(self, own: pd.DataFrame, metric: str, name: str, value: Callable[[np.ndarray, dict[str, np.ndarray]], np.ndarray]):
        super().__init__(own, "k_dist", metric)
        self.name, self.value, self.total, self.weight = name, value, np.zeros(len(own)), np.zeros(len(own))

    def add(self, rows: slice, own: np.ndarray, others: dict[str, np.ndarray], d: np.ndarray) -> None:
        size = rows.stop - rows.start
        self.total[rows] += np.bincount(own, others["w"] * self.value(d, others), size)
        self.weight[rows] += np.bincount(own, others["w"], size)

    def result(self) -> pd.DataFrame:
        return self.own.assign(**{self.name: np.divide(self.total, self.weight, out=np.full(len(self.own), np.nan), where=self.weight > 0)})


class PointSets:
    """Unique weighted points (group cols, uid, w, features) placed in blocks, ready to meet their neighbours."""

    def __init__(self, uniq: DataFrame, group_cols: list[str], k: int, metric: str = "euclid", ties: str = "distinct",
                 block_size: int | None = None):
        self.scratch = Scratch(uniq.sparkSession)
        points = self.scratch.keep("placed", placed(uniq, group_cols, metric, block_size or block_size_for(k)))
        # Only blocks need the distances to pivots: points are moved without them.
        self.extents = materialize(extents_of(points))
        self.parts = max(1, self.extents.count())
        self.points = self.scratch.keep("points", bounded(points.drop("reach"), self.parts, k, metric, ties))
        self.scratch.drop("placed")
        self.near = near_blocks(self.extents, self.points, "bound")
        self.k, self.metric, self.ties = k, metric, ties
        self.together = max(1, min(max(AREA_BLOCKS, self.parts // AREAS), AREA_NEIGHBOURS // k // (block_size or block_size_for(k))))

    def _meet(self, points: DataFrame, near: DataFrame, visitor: Callable[[pd.DataFrame], Visitor], schema: str) -> DataFrame:
        return meet(points, near, self.parts, self.together, visitor, schema)

    def edges(self) -> DataFrame:
        """(uid, nbr, w_nbr, dist, rank, k_dist) of all neighbours, ties kept; ``rank`` numbers a point's distinct distances."""
        k, metric, ties = self.k, self.metric, self.ties
        return self._meet(self.points, self.near, lambda own: Edges(own, k, metric, ties), EDGE)

    def densities(self) -> DataFrame:
        """(uid, lrd, mean_nbr) of every point: its local reachability density and the mean one of its neighbours, null without any.

        The points meet three times, for k-distances, densities and means,
        so that no list of neighbours is ever stored.  Each time, those of the
        meeting before are removed, and in the end the placed points as well:
        they cannot meet again.
        """
        k, metric, ties = self.k, self.metric, self.ties
        points = self.scratch.keep("met", self._meet(self.points, self.near, lambda own: Distances(own, k, metric, ties), f"{POINT}, k_dist double"))
        self.scratch.drop("points")
        near = materialize(near_blocks(self.extents, points, "k_dist"))
        reach = lambda own: Mean(own, metric, "reached", lambda d, others: np.maximum(d, others["k_dist"]))
        points = self.scratch.keep("met", self._meet(points, near, reach, f"{POINT}, k_dist double, reached double"))
        # A point that is some point's neighbour has neighbours itself, so its density is known.
        density = lambda own: Mean(own, metric, "mean_nbr", lambda d, others: 1 / np.nan_to_num(others["reached"], nan=np.inf))
        points = self._meet(points, near, density, f"{POINT}, k_dist double, reached double, mean_nbr double")
        known = lambda c: F.when(~F.isnan(c), F.col(c))
        found = materialize(points.select("uid", (1 / known("reached")).alias("lrd"), known("mean_nbr").alias("mean_nbr")))
        self.scratch.drop("met")
        return found
