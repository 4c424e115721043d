"""Exact top-k by inner product: a kNN join over Voronoi cells.

Rows are assigned to the nearest of some pivots. For a row x in the cell of pivot p, the
inner product with a query q lies within |q| * |x - p| of q.p. A summary of each cell, its
rows closest to the pivot, thus gives every query a score that k rows are sure to reach,
and from that the distance to the pivot below which rows of a cell cannot matter. Queries
are grouped by cell; a row is copied only to the groups that may need it, and each group
is solved by matrix products, in blocks of bounded size, as many as the rows it needs fill.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signup_analytics.llm.ordered import stored

PIVOTS = 128
QUERIES_PER_GROUP = 2_000
ROWS_PER_BLOCK = 40_000
# Doubles hold whole numbers up to here exactly.
_EXACT = float(1 << 53)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length, packed as doubles, as rows of a matrix."""
    packed = column.to_pylist()
    return np.frombuffer(b"".join(packed), dtype=np.float64).reshape(len(packed), -1)


def _whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id``, ``size`` and ``vector`` (floor(scale * x), packed) of the usable vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.floor(scale * np.array(v, dtype=np.float64)) + 0.0 for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(r) for r in rows], pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())],
                names=["id", "size", "vector"],
            )

    kind = vectors.schema[id_column].dataType.simpleString()
    value = F.col(vector_column)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col(id_column).isNotNull() & value.isNotNull()).where(finite)
    return usable.select(id_column, vector_column).mapInArrow(pack, f"id {kind}, size int, vector binary")


def _in_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``cell``, the nearest pivot, and ``distance`` to it."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column("vector"))
                near = np.square(points).sum(axis=1)[:, None] - 2 * points @ pivots.T + np.square(pivots).sum(axis=1)
                cell = near.argmin(axis=1)
                distance = np.sqrt(np.square(points - pivots[cell]).sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell, pa.int32()), pa.array(distance)], names=[*batch.schema.names, "cell", "distance"]
                )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(assign, f"{schema}, cell int, distance double")


def _least_distances(queries: DataFrame, pivots: np.ndarray, close: np.ndarray, k: int) -> DataFrame:
    """Per group of queries and cell, the distance from the pivot from which rows matter.

    ``close`` has the k + 1 least distances per cell (infinite where there are fewer), one
    more than needed as a query may be among them.
    """

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[int, np.ndarray] = {}
        for batch in batches:
            groups = batch.column("part").to_numpy(zero_copy_only=False)
            for first in range(0, batch.num_rows, 256):
                points = _matrix(batch.column("vector").slice(first, 256))
                length = np.maximum(np.sqrt(np.square(points).sum(axis=1)), 1e-9)[:, None]
                at_pivot = points @ pivots.T
                sure = (at_pivot[:, :, None] - length[:, :, None] * close[None]).reshape(len(points), -1)
                reached = -np.partition(-sure, min(k, sure.shape[1] - 1), axis=1)[:, min(k, sure.shape[1] - 1), None]
                # A little is taken off so that rounding cannot drop a row.
                needed = (reached - at_pivot) / length * (1 - 1e-9) - 1e-6
                for group, row in zip(groups[first : first + 256].tolist(), needed):
                    least[group] = np.minimum(least.get(group, np.inf), row)
        for group, row in least.items():
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([group] * len(row), pa.int64()), "cell": pa.array(range(len(row)), pa.int32()), "least": row}
            )

    parts = queries.select("part", "vector").mapInArrow(bound, "part bigint, cell int, least double")
    return parts.groupBy("part", "cell").agg(F.min("least").alias("least"))


def _blocks(placed: DataFrame, least: DataFrame) -> DataFrame:
    """Per group of queries, the number of ``blocks`` for the rows that it needs.

    Rows are counted by cell and band of distances, a small table; a band counts as needed
    if any of it may be.
    """
    band = F.floor(F.log2(F.col("distance") + 1) * 64)
    bands = placed.groupBy("cell", band.alias("band")).agg(F.count(F.lit(1)).alias("rows"), F.max("distance").alias("farthest"))
    rows = bands.join(least, on="cell").where("farthest >= least").groupBy("part").agg(F.sum("rows").alias("rows"))
    return stored(rows.select("part", F.ceil(F.col("rows") / ROWS_PER_BLOCK).alias("blocks")), "blocks")


def best_rows(queries: np.ndarray, query_ids: list, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(query, id, score) of the k best rows for each query, ties to smaller ids, itself left out."""
    biggest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
    if biggest >= _EXACT:
        queries, rows = (np.array([[int(x) for x in row] for row in m], dtype=object) for m in (queries, rows))
    for first in range(0, len(queries), 64):
        scores = queries[first : first + 64] @ rows.T
        for query, row in zip(query_ids[first : first + 64], scores):
            others = np.flatnonzero(ids != query)
            own = row[others]
            if len(own) > k:
                least = np.partition(own, len(own) - k)[len(own) - k]
                others = others[own >= least]
            for i in others[np.lexsort((ids[others], -row[others]))[:k]]:
                yield query, ids[i], int(row[i])


def top_k_join(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the row's id and ``score``, for the k best rows per query.

    Components become floor(scale * x); the score is the inner product of those whole
    numbers, and ties go to the smaller id. A query meets every row but those with its own
    id, and only vectors of its own length. Null vectors, and vectors with null or
    non-finite components, take no part. With fewer than k others, all are returned.
    """
    usable = stored(_whole_vectors(vectors, id_column, vector_column, scale), "vectors")
    asking = usable.join(vectors.where(is_query).select(F.col(id_column).alias("id")).distinct(), on="id", how="left_semi")
    # Of equal vectors only the k + 1 smallest ids can be in a result; one may be the query.
    same = Window.partitionBy("vector").orderBy("id")
    distinct = usable.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).drop("nth")
    found = None
    for (size,) in usable.select("size").distinct().orderBy("size").collect():
        part = _top_k_of_size(distinct.where(F.col("size") == size), asking.where(F.col("size") == size), k)
        found = part if found is None else found.union(part)
    if found is None:
        kind = vectors.schema[id_column].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, `{id_column}` {kind}, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )


def query_groups(sizes: dict[int, int], order: list[int], most: int) -> list[tuple[int, int]]:
    """Per cell, the first group of its queries and the number of groups they are spread over.

    ``sizes`` has the queries per cell. Cells that are neighbours in ``order`` share a group
    while they are small; a cell with many queries gets groups in proportion.
    """
    spans, seen = [(0, 1)] * len(order), 0
    for cell in order:
        first, seen = seen // most, seen + sizes.get(cell, 0)
        spans[cell] = (first, max(1, -(-seen // most) - first))
    return spans


def _top_k_of_size(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()
    pivots = np.array([np.frombuffer(row["vector"], dtype=np.float64) for row in sample])
    placed = stored(_in_cells(rows, pivots), "cells")
    nearest = Window.partitionBy("cell").orderBy("distance")
    summary = placed.select("cell", "distance", F.row_number().over(nearest).alias("nth")).where(F.col("nth") <= k + 1)
    close = np.full((len(pivots), k + 1), np.inf)
    for row in summary.collect():
        close[row["cell"], row["nth"] - 1] = row["distance"]

    located = stored(_in_cells(queries, pivots).select("id", "vector", "cell"), "queries")
    sizes = {row["cell"]: row["count"] for row in located.groupBy("cell").count().collect()}
    order = np.argsort(pivots[:, 0] if pivots.shape[1] else np.zeros(len(pivots))).tolist()
    groups = query_groups(sizes, order, QUERIES_PER_GROUP)
    span = F.get(F.array(*[F.struct(F.lit(a).alias("first"), F.lit(n).alias("parts")) for a, n in groups]), F.col("cell"))
    part = span["first"] + F.pmod(F.xxhash64("id"), span["parts"])
    grouped = located.select("id", "vector", part.cast("bigint").alias("part"))

    least = stored(_least_distances(grouped, pivots, close, k), "bounds")
    blocks = _blocks(placed, least)
    needed = placed.join(least.join(blocks, on="part"), on="cell").where("distance >= least")
    dealt = needed.select("id", "vector", "part", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    asked = grouped.join(blocks, on="part").withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids = right.column("id").to_numpy()
            found = list(best_rows(_matrix(left.column("vector")), left.column("id").to_pylist(), _matrix(right.column("vector")), ids, k))
        kind = left.schema.field("id").type
        return pa.table(
            {
                "query_id": pa.array([q for q, _, _ in found], kind),
                "id": pa.array([i for _, i, _ in found], kind),
                "score": pa.array([s for _, _, s in found], pa.int64()),
            }
        )

    kind = rows.schema["id"].dataType.simpleString()
    return (
        asked.groupBy("part", "block")
        .cogroup(dealt.groupBy("part", "block"))
        .applyInArrow(solve, f"query_id {kind}, id {kind}, score bigint")
    )
