"""Mine hard negatives: for an anchor and each of its positives, the best rows of other labels.

The search is exact. Anchors are clustered by direction. All anchors of a cluster lie within
some angle of its centre, so a row's inner product with any of them is at most its length
times the cosine of what is left of its own angle to the centre: its angular upper bound.
A cluster's candidates are sorted by that bound once, and every anchor walks down the
shared list until no later row can still matter to it.

A list holds only rows that some anchor of the cluster may need. That is known beforehand
from a small sample of rows: what they already offer an anchor, others have to beat. Long
lists are dealt out to several tasks like cards; each hand is sorted and walked by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signup_analytics.llm.ordered import stored

# These affect the speed only: rows and anchors looked at beforehand, anchors per cluster,
# clusters, and rows of a list per task.
SAMPLE = 2_048
ANCHORS_PER_CLUSTER = 500
MOST_CLUSTERS = 1_024
ROWS_PER_HAND = 20_000
_STEP = 512
# Scores are whole numbers, so bounds may be this much off without hiding a row.
_SLACK = 0.5
# Doubles hold whole numbers up to here exactly.
_EXACT = float(1 << 53)
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def _matrix(packed: list[bytes], width: int) -> np.ndarray:
    """Packed vectors as rows of a matrix; shorter ones are filled up with zeros."""
    return np.frombuffer(b"".join(vector.ljust(8 * width, b"\0") for vector in packed)).reshape(-1, width)


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector``: floor(scale * x) of each component, packed as doubles.

    Rows that lack an id, label or vector or have a null or non-finite component are left
    out. Of rows with one id, that with the smallest label and vector stands.
    """
    value = F.transform(vector_column, lambda x: x.cast("double"))
    named = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), value.alias("vector"))
    usable = named.where("id is not null and label is not null and vector is not null").where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    )
    first = Window.partitionBy("id").orderBy("label", "vector")
    unique = usable.withColumn("nth", F.row_number().over(first)).where("nth = 1").drop("nth")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [(np.floor(scale * np.array(v, dtype=np.float64)) + 0.0).tobytes() for v in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())], names=["id", "label", "vector"])

    kinds = [f"{name} {unique.schema[name].dataType.simpleString()}" for name in ("id", "label")]
    return unique.mapInArrow(pack, f"{', '.join(kinds)}, vector binary")


def _lengths(points: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt(np.square(points).sum(axis=1)), 1e-9)


def cluster_centres(points: np.ndarray, clusters: int, rounds: int = 6) -> np.ndarray:
    """Unit vectors around which the directions of ``points`` gather."""
    directions = points / _lengths(points)[:, None]
    centres = directions[:: -(-len(directions) // clusters)].copy()
    for _ in range(rounds):
        nearest = (directions @ centres.T).argmax(axis=1)
        for cluster in np.unique(nearest):
            centres[cluster] = directions[nearest == cluster].sum(axis=0)
        centres /= _lengths(centres)[:, None]
    return centres


def upper_bounds(points: np.ndarray, centres: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Per row and cluster, the most an inner product with a unit vector of the cluster can be.

    ``spread`` is the largest angle between a cluster's members and its centre.
    """
    length = _lengths(points)[:, None]
    angle = np.arccos(np.clip(points @ centres.T / length, -1, 1))
    # A little is added so that rounding cannot hide a row.
    return length * (np.cos(np.clip(angle - spread, 0, np.pi)) + 1e-9)


def _products(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products, exact for whole numbers of any size."""
    if np.abs(points).max(initial=0) * np.abs(others).max(initial=0) * points.shape[1] < _EXACT:
        return points @ others.T
    one, two = (np.array([[int(x) for x in row] for row in m], dtype=object) for m in (points, others))
    return one @ two.T


class Walk:
    """One anchor's way down a list: the best ``k`` rows so far in each of its windows of scores."""

    def __init__(self, label, same: bool, windows: list[dict], k: int):
        self.label, self.same, self.k = label, same, k
        self.windows = [(w["window"], w["low"], w["high"]) for w in windows]
        self.found: list[list[tuple]] = [[] for _ in windows]

    def needs(self) -> int:
        """The least score that could still change a result."""
        return min(
            max(low, -found[-1][0]) if len(found) == self.k else low
            for (_, low, _), found in zip(self.windows, self.found)
        )

    def see(self, own, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        """Take in rows; ``own`` is the anchor's id, which is never a result."""
        fits = (scores >= self.needs()) & ((labels == self.label) == self.same) & (ids != own)
        rows = sorted((-int(scores[i]), ids[i]) for i in np.flatnonzero(fits))
        for number, (_, low, high) in enumerate(self.windows):
            inside = (row for row in rows if low <= -row[0] <= high)
            self.found[number] = list(islice(merge(self.found[number], inside), self.k))


def _best_in_windows(rows: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """The best ``k`` rows in every window of every anchor: ``anchor``, ``window``, ``rank``, ``id``, ``score``.

    ``anchors`` has ``id``, ``label``, ``vector`` and ``windows``, an array of (window, low,
    high) with bounds of the score. Rows are those of the anchor's label or, unless
    ``same``, those of all others; ties go to the smaller id.
    """
    spark = rows.sparkSession
    id_kind, label_kind = (rows.schema[name].dataType.simpleString() for name in ("id", "label"))
    by_chance = [F.xxhash64("id"), "id"]
    some = rows.orderBy(*by_chance).limit(SAMPLE).collect()
    asking = anchors.orderBy(*by_chance).limit(SAMPLE).select("vector").collect()
    if not asking:
        return spark.createDataFrame([], f"anchor {id_kind}, window int, rank int, id {id_kind}, score bigint")
    width = rows.agg(F.max(F.octet_length("vector"))).first()[0] // 8
    clusters = min(MOST_CLUSTERS, -(-anchors.count() // ANCHORS_PER_CLUSTER), len(asking))
    centres = cluster_centres(_matrix([row["vector"] for row in asking], width), clusters)
    sample = (
        np.array([row["id"] for row in some]),
        np.array([row["label"] for row in some]),
        _matrix([row["vector"] for row in some], width),
    )
    windows = "array<struct<window:int,low:bigint,high:bigint>>"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each anchor's cluster, its angle there, and what the sampled rows leave to be beaten."""
        for whole in batches:
            for first in range(0, whole.num_rows, _STEP):
                batch = whole.slice(first, _STEP)
                points = _matrix(batch.column("vector").to_pylist(), width)
                length = _lengths(points)
                near = points @ centres.T / length[:, None]
                raised, level = [], []
                names, labels, asked = (batch.column(c).to_pylist() for c in ("id", "label", "windows"))
                for i, scores in enumerate(_products(points, sample[2])):
                    walk = Walk(labels[i], same, asked[i], k)
                    walk.see(names[i], sample[0], sample[1], scores)
                    for window, found in zip(asked[i], walk.found):
                        window["low"] = -found[-1][0] if len(found) == k else window["low"]
                    raised.append(asked[i])
                    level.append((walk.needs() - _SLACK) / length[i])
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c) for c in ("id", "label", "vector")),
                        pa.array(raised, batch.column("windows").type),
                        pa.array(near.argmax(axis=1), pa.int32()),
                        # A vector of zeros has no direction, so it may lie anywhere.
                        pa.array(np.where(points.any(axis=1), np.arccos(np.clip(near.max(axis=1), -1, 1)) + 1e-7, np.pi)),
                        pa.array(level, pa.float64()),
                    ],
                    names=["id", "label", "vector", "windows", "cluster", "angle", "level"],
                )

    asked = stored(
        anchors.select("id", "label", "vector", "windows").mapInArrow(
            place,
            f"id {id_kind}, label {label_kind}, vector binary, windows {windows}, cluster int, angle double, level double",
        ),
        "anchors",
    )
    spread, least = np.zeros(len(centres)), np.full(len(centres), np.inf)
    for row in asked.groupBy("cluster").agg(F.max("angle").alias("angle"), F.min("level").alias("level")).collect():
        spread[row["cluster"]], least[row["cluster"]] = row["angle"], row["level"]

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row's clusters in which it may matter, with its upper bounds there."""
        for batch in batches:
            if batch.num_rows:
                bounds = upper_bounds(_matrix(batch.column("vector").to_pylist(), width), centres, spread)
                lists = [[{"cluster": c, "bound": row[c]} for c in np.flatnonzero(row >= least).tolist()] for row in bounds]
                kind = pa.list_(pa.struct([("cluster", pa.int32()), ("bound", pa.float64())]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, kind)], names=[*batch.schema.names, "lists"])

    kinds = f"id {id_kind}, label {label_kind}, vector binary, lists array<struct<cluster:int,bound:double>>"
    listed = rows.select("id", "label", "vector").mapInArrow(bound, kinds).select("id", "label", "vector", F.inline("lists"))
    # Lists of one label are kept apart where only that label matters.
    group = ["cluster", "label"] if same else ["cluster"]
    needs = asked.groupBy(*group).agg(
        F.min("level").alias("level"), F.ceil(F.count(F.lit(1)) / (2 * ANCHORS_PER_CLUSTER)).cast("int").alias("crowds")
    )
    # Without labels there is one row per cluster, and few clusters.
    small = (lambda table: table) if same else F.broadcast
    listed = listed.join(small(needs), on=group).where("bound >= level").drop("level")
    hands = listed.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_HAND).cast("int").alias("hands"))
    dealt = (
        listed.join(small(hands), on=group)
        .withColumn("hand", F.pmod(F.xxhash64("id"), "hands").cast("int"))
        .withColumn("crowd", F.explode(F.sequence(F.lit(0), F.col("crowds") - 1)))
    )
    walking = (
        asked.join(small(needs.select(*group, "crowds")), on=group)
        .join(small(hands), on=group)
        .withColumn("crowd", F.pmod(F.xxhash64("id"), "crowds").cast("int"))
        .withColumn("hand", F.explode(F.sequence(F.lit(0), F.col("hands") - 1)))
    )

    def walk_list(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            right = right.sort_by([("bound", "descending")])
            bounds, ids = right.column("bound").to_numpy(), right.column("id").to_numpy()
            labels, packed = right.column("label").to_numpy(), right.column("vector")
            names, own = left.column("id").to_pylist(), left.column("label").to_pylist()
            points = _matrix(left.column("vector").to_pylist(), width)
            length = _lengths(points)
            walks = [Walk(label, same, asked, k) for label, asked in zip(own, left.column("windows").to_pylist())]
            for first in range(0, len(bounds), _STEP):
                going = [i for i, walk in enumerate(walks) if bounds[first] * length[i] + _SLACK >= walk.needs()]
                if not going:
                    break
                part = slice(first, first + _STEP)
                scores = _products(points[going], _matrix(packed.slice(first, _STEP).to_pylist(), width))
                for i, row in zip(going, scores):
                    walks[i].see(names[i], ids[part], labels[part], row)
            for name, walk in zip(names, walks):
                for (window, _, _), best in zip(walk.windows, walk.found):
                    found += [(name, window, number, -score) for score, number in best]
        columns = list(zip(*found)) or [[]] * 4
        kinds = (left.schema.field("id").type, pa.int32(), left.schema.field("id").type, pa.int64())
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["anchor", "window", "id", "score"])

    met = [*group, "crowd", "hand"]
    found = (
        walking.select(*met, "id", *[c for c in ("label", "vector", "windows") if c not in met])
        .groupBy(*met)
        .cogroup(dealt.select(*met, "id", *[c for c in ("label", "vector", "bound") if c not in met]).groupBy(*met))
        .applyInArrow(walk_list, f"anchor {id_kind}, window int, id {id_kind}, score bigint")
    )
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("anchor", "window", "rank", "id", "score")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    scale: int = 256,
) -> DataFrame:
    """Per anchor and positive, the ``negatives`` best rows of another label that score close to it.

    A row's score is its inner product with the anchor, over components floor(scale * x).
    The positives are the anchor's ``positives`` best other rows of its label. Negatives
    score at most as high as the positive and at least ``least_percent`` of that, so a
    positive with a score below 0 has none. Ties go to the smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.

    Rows with a null id or label, a null vector or a null or non-finite component take no
    part. Of rows with one id only one counts. Shorter vectors count as filled up with
    zeros. An empty table gives no rows, and other columns are ignored.
    """
    marked = vectors.where(is_anchor).select(F.col(id_column).alias("id")).distinct()
    rows = stored(whole_vectors(vectors, id_column, vector_column, label_column, scale), "vectors")
    anchors = rows.join(marked, on="id", how="left_semi")

    def window(number: Column, low: Column, high: Column) -> Column:
        return F.struct(number.cast("int").alias("window"), low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))

    everything = F.array(window(F.lit(0), F.lit(_LOWEST), F.lit(_HIGHEST)))
    near = stored(_best_in_windows(rows, anchors.withColumn("windows", everything), positives, same=True), "positives")

    lowest = F.expr(f"(cast(score as decimal(38,0)) * {int(least_percent)} + 99) div 100")
    asked = near.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(
        F.sort_array(F.collect_list(window(F.col("rank"), lowest, F.col("score")))).alias("windows")
    )
    hard = _best_in_windows(rows, stored(anchors.join(asked, on="id"), "asked"), negatives, same=False)
    positive = near.select("anchor", F.col("rank").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(positive, on=["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
