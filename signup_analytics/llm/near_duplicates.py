"""Groups of near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. One pass turns every text into its set of word shingles and keeps the minima of many
   permutations: hashed in bands, and the lowest bits of each, packed.
2. Documents with equal sets are one from here on.
3. Documents that share a band are candidates. Each is compared with the first document of
   its bucket: an estimate from the packed bits, corrected for minima that agree by chance,
   drops clearly different pairs; the others are confirmed on their full sets.
4. Confirmed links form components. In most buckets all documents are then connected. In
   those that are not, the documents outside the largest component are compared with the
   whole bucket on full sets, in blocks, so no link inside a bucket is lost, and a bucket
   of copies costs one comparison for each, not one for each pair.

A link at the least similarity goes unseen only if no band agrees; the bands are chosen so
that this happens to fewer than one such link in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signup_analytics.llm.ordered import stored
from signup_analytics.llm.shingles import minima, mixed, permutations, shingle_set
from signup_analytics.operators.components import connected_components
from signup_analytics.operators.skew import lookup_join

PERMUTATIONS = 128
BITS = 2
# Estimates are off by 0.04 or so; pairs this far below the least similarity are dropped,
# which hits fewer than one link in ten million.
MARGIN = 0.25
BLOCK = 400
# Linked documents that a task keeps in memory at a time.
MOST_NODES = 500_000


def rows_per_band(similarity: float, size: int = PERMUTATIONS, missed: float = 1e-6) -> int:
    """The most minima per band at which a link is missed with at most this probability."""
    fits = [r for r in range(1, 9) if (1 - similarity**r) ** (size // r) <= missed]
    return max(fits, default=1)


def _signatures(docs: DataFrame, id_column: str, text_column: str, width: int, rows: int) -> DataFrame:
    multipliers, offsets = permutations(PERMUTATIONS)
    bands = PERMUTATIONS // rows
    names = ["id", "n_shingles", "set_key", "bands", "bits"]

    def sign(text: str | None) -> tuple:
        shingles = shingle_set(text, width)
        if not len(shingles):
            return 0, None, None, None
        least = minima(shingles, multipliers, offsets)
        keys = np.arange(1, bands + 1, dtype=np.uint64)
        for row in range(rows):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + least[row : bands * rows : rows])
        low = np.unpackbits((least & 3).astype(np.uint8)[:, None], axis=1)[:, -BITS:]
        return len(shingles), blake2b(shingles, digest_size=16).digest(), keys.view(np.int64), np.packbits(low).tobytes()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = list(zip(*[sign(text.as_py()) for text in batch.column(1)])) or [[]] * 4
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(column, kind) for column, kind in zip(signed, kinds)]], names=names
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        measure, f"id {kind}, n_shingles bigint, set_key binary, bands array<bigint>, bits binary"
    )


def _sets(docs: DataFrame, ids: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """``id`` and its whole shingle ``set`` (packed 64-bit hashes) for the given ids."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "set"])

    wanted = docs.select(F.col(id_column).alias("id"), text_column).join(ids, on="id", how="left_semi")
    return wanted.mapInArrow(collect, f"id {docs.schema[id_column].dataType.simpleString()}, set binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``id``, ``other``) whose sets are at least ``percent`` similar."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(s.as_py(), dtype=np.uint64) for s in (one, two))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["id"].dataType.simpleString()
    others = sets.select(F.col("id").alias("other"), F.col("set").alias("other_set"))
    both = pairs.join(sets, on="id").join(others, on="other")
    return both.select("id", "other", "set", "other_set").mapInArrow(confirm, f"id {kind}, other {kind}")


def similar_bits(pairs: DataFrame, least: float) -> DataFrame:
    """The pairs (``id``, ``other``) whose ``bits`` and ``other_bits`` suggest this similarity.

    Of the minima, a share J agrees because the sets do, and one in 2^b of the others agrees
    in its low b bits by chance; the estimate takes that part away.
    """
    chance = 1 / (1 << BITS)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1)
                for c in (2, 3)
            )
            differ = one ^ two
            # A minimum differs if either of its two neighbouring bits does.
            differ = (differ | differ >> 1) & 0x55
            equal = 1 - np.bitwise_count(differ).sum(axis=1) / PERMUTATIONS
            yield batch.select([0, 1]).filter(pa.array((equal - chance) / (1 - chance) >= least))

    kind = pairs.schema["id"].dataType.simpleString()
    return pairs.select("id", "other", "bits", "other_bits").mapInArrow(select, f"id {kind}, other {kind}")


def _links_between(members: DataFrame, percent: int) -> DataFrame:
    """Links between components inside buckets.

    ``members`` has ``key``, ``id``, ``component``, ``outside`` and ``set``. Outsiders meet
    all members of their bucket, in blocks of either side.
    """
    blocks = members.groupBy("key").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("wide"),
        F.ceil(F.count_if("outside") / BLOCK).cast("int").alias("high"),
    )
    dealt = members.join(blocks, on="key").withColumn("deal", F.xxhash64("id"))
    columns = ["key", "component", "set"]
    asked = dealt.where("outside").select(
        *columns, F.lit(True).alias("asks"), F.pmod("deal", "high").cast("int").alias("row"),
        F.explode(F.sequence(F.lit(0), F.col("wide") - 1)).alias("column"),
    )
    met = dealt.select(
        *columns, F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), F.col("high") - 1)).alias("row"),
        F.pmod("deal", "wide").cast("int").alias("column"),
    )

    def compare(table: pa.Table) -> pa.Table:
        names = table.column("component").to_pylist()
        asks = table.column("asks").to_pylist()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("set").to_pylist()]
        there = [i for i, asking in enumerate(asks) if not asking]
        sizes = np.array([len(sets[i]) for i in there], dtype=np.int64)
        if not len(sizes):
            return pa.table({"id": table.column("component")[:0], "other": table.column("component")[:0]})
        shingles = np.concatenate([sets[i] for i in there])
        order = np.argsort(shingles, kind="stable")
        shingles, owners = shingles[order], np.repeat(np.arange(len(there)), sizes)[order]
        joined: dict = {}

        def root(name):
            while name in joined:
                name = joined[name]
            return name

        links = []
        for i in (i for i, asking in enumerate(asks) if asking):
            first, last = np.searchsorted(shingles, sets[i]), np.searchsorted(shingles, sets[i], side="right")
            runs = last - first
            places = np.repeat(last - np.cumsum(runs), runs) + np.arange(runs.sum())
            shared = np.bincount(owners[places], minlength=len(there))
            for k in np.flatnonzero(100 * shared >= percent * (sizes + len(sets[i]) - shared)).tolist():
                a, b = root(names[i]), root(names[there[k]])
                if a != b:
                    joined[max(a, b)] = min(a, b)
                    links.append((names[i], names[there[k]]))
        kind = table.schema.field("component").type
        return pa.table({"id": pa.array([a for a, _ in links], kind), "other": pa.array([b for _, b in links], kind)})

    kind = members.schema["component"].dataType.simpleString()
    return asked.union(met).groupBy("key", "row", "column").applyInArrow(compare, f"id {kind}, other {kind}")


def as_stars(links: DataFrame) -> DataFrame:
    """``links`` (``id``, ``other``) with those of each task turned into stars around the smallest ids.

    They connect the same documents. Few links fit into one task, and finding their components
    then takes no further round; many links still become fewer and their chains shorter.
    """
    most = MOST_NODES

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def root(node):
            while above[node] != node:
                above[node] = node = above[above[node]]
            return node

        def stars() -> pa.RecordBatch:
            found = [(node, root(node)) for node in above]
            columns = zip(*[(node, least) for node, least in found if node != least])
            columns = [pa.array(column, kind) for column in columns] or [pa.array([], kind)] * 2
            return pa.RecordBatch.from_arrays(columns, names=["id", "other"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for one, two in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                above.setdefault(one, one)
                above.setdefault(two, two)
                one, two = root(one), root(two)
                above[max(one, two)] = min(one, two)
            if len(above) > most:
                yield stars()
                above.clear()
        if above:
            yield stars()

    kind = links.schema["id"].dataType.simpleString()
    return links.distinct().mapInArrow(join, f"id {kind}, other {kind}")


def near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: ``id_column``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``width``-word shingles are at least ``percent``
    similar (Jaccard). ``component_id`` is the smallest id that can be reached over links,
    and the document with that id is the one kept. Null, empty and blank texts have no
    shingles and are linked with nothing. Rows with the same id count as one document and
    share its fate; a null id gives a null component and is kept. An empty table gives no
    rows, and other columns are ignored.
    """
    rows = rows_per_band(percent / 100)
    signed = stored(_signatures(docs, id_column, text_column, width, rows), "signatures")
    known = signed.where("set_key is not null and id is not null")
    distinct = stored(known.groupBy("set_key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("rows")), "sets")
    single = known.join(distinct.select("set_key", "id"), on=["set_key", "id"], how="left_semi")

    banded = single.select("id", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("id").alias("other"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(banded.join(buckets, on="key"), "buckets")

    sets = stored(_sets(docs, members.select("id").distinct(), id_column, text_column, width), "shingles")
    bits = single.select("id", "bits")
    pairs = (
        members.where("id != other").select("id", "other").distinct()
        .join(bits, on="id")
        .join(bits.select(F.col("id").alias("other"), F.col("bits").alias("other_bits")), on="other")
    )
    near = similar_bits(pairs, percent / 100 - MARGIN)
    found = connected_components(as_stars(_confirmed(near, sets, percent)))

    placed = members.join(found.withColumnRenamed("node", "id"), on="id", how="left").select(
        "key", "id", F.coalesce("component", "id").alias("component")
    )
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("most"), F.count(F.lit(1)).alias("parts"), F.sum("n").alias("size")
    )
    open_buckets = largest.where("parts > 1 and size > 2").select("key", F.col("most.component").alias("main"))
    unsettled = placed.join(open_buckets, on="key").select(
        "key", "id", "component", (F.col("component") != F.col("main")).alias("outside")
    )
    joined = connected_components(as_stars(_links_between(unsettled.join(sets, on="id"), percent)))

    merged = joined.select(F.col("node").alias("component"), F.col("component").alias("merged"))
    groups = (
        distinct.join(found.withColumnRenamed("node", "id"), on="id", how="left")
        .withColumn("component", F.coalesce("component", "id"))
        .join(merged, on="component", how="left")
        .select("set_key", "rows", F.coalesce("merged", "component").alias("component_id"))
    )
    total = groups.agg(F.sum("rows")).scalar()
    narrow = signed.select("id", "n_shingles", "set_key")
    labelled = lookup_join(narrow, groups, "set_key", rows_column="rows", total=total, salt_columns=["id"])
    component = F.coalesce("component_id", "id")
    return labelled.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
