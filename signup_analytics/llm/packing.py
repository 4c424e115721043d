"""Pack tokenized documents into as few sequences of fixed length as possible.

Minimum bin slack: each sequence starts with the longest piece left, and a subset-sum
search over the remaining lengths, on the bits of one integer, finds the combination that
fills it best; those pieces are then removed.

Pieces of equal length are interchangeable, so the search needs only the number of pieces
per length, a table that does not grow with the data. A combination is repeated as often
as the counts allow, which keeps the plan short. Spark then numbers the pieces of each
length and looks up their places in the plan. Token ids take no part in that; they meet
their places once, at the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signup_analytics.llm.ordered import running_totals, stored
from signup_analytics.llm.tokenizing import word_tokenizer

CAPACITY = 4096


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The pieces whose lengths add up closest to ``room`` without exceeding it.

    ``counts`` has the number of pieces per length; longer pieces are tried first, and the
    search stops once ``room`` is reached exactly.
    """
    within = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, several = min(counts[length], room // length), 1
        while left and not reached >> room:
            several = min(several, left)
            steps.append((reached, length, several))
            reached |= (reached << (length * several)) & within
            left -= several
            several *= 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for before, length, several in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + several
            total -= length * several
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths that use up ``counts``, each with how often it is repeated."""
    left = {length: count for length, count in counts.items() if count}
    plan = []
    while left:
        longest = max(left)
        others = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = fullest(others, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // c for n, c in chosen.items())
        plan.append((times, chosen))
        for n, c in chosen.items():
            left[n] -= times * c
            if not left[n]:
                del left[n]
    return plan


def _lookup(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows of (length, first number, pieces per sequence, first sequence, offset), sorted."""
    rows, used, sequence = [], {}, 0
    for times, chosen in plan:
        offset = 0
        for length, several in chosen.items():
            first = used.get(length, 0)
            rows.append((length, first, several, sequence, offset))
            used[length] = first + times * several
            offset += length * several
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _as_type(packed: list[bytes], old: str, new: str) -> list[bytes]:
    """Packed numbers of type ``old`` as numbers of type ``new``."""
    return packed if old == new else [np.frombuffer(ids, dtype=old).astype(new).tobytes() for ids in packed]


def tokenized_pieces(
    docs: DataFrame, definition: str, *, capacity: int = CAPACITY, end_id: int = 1,
    id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False, id_type: str = "<u4",
) -> DataFrame:
    """Per piece of a document: ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its token ids and ``end_id``; one longer than ``capacity`` is cut into
    pieces of that length, the last of which may be shorter. ``keep_ids`` adds ``ids``,
    little-endian unsigned numbers, by default of 32 bits.
    """
    names = [id_column, "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                rows, numbers, starts, parts = [], [], [], []
                encoded = tokenizer.encode([text or "" for text in batch.column(1).to_pylist()])
                for row, ids in enumerate(encoded):
                    ids += end
                    for number, start in enumerate(range(0, len(ids), 4 * capacity)):
                        rows.append(row)
                        numbers.append(number)
                        starts.append(start // 4)
                        parts.append(ids[start : start + 4 * capacity])
                columns = [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(numbers, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array([len(part) // 4 for part in parts], pa.int64()),
                    pa.array([zlib.crc32(part) for part in parts], pa.int64()),
                    *[pa.array(_as_type(parts, "<u4", id_type), pa.binary()) for _ in range(keep_ids)],
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select(id_column, text_column).mapInArrow(cut, schema + ", ids binary" * keep_ids)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, *, capacity: int = CAPACITY, end_id: int = 1,
    id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False,
) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    Returns the rows of ``tokenized_pieces`` with ``sequence_id`` and ``offset``, the place
    of the piece in its sequence; offsets leave no gaps. The tokenizer file is read where
    the job is started and must drop white space. A null or empty text is one end id;
    repeated rows are packed separately; an empty table gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    # Two bytes hold the ids of most vocabularies, which halves what is stored and moved.
    short = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
    pieces = tokenized_pieces(
        docs, definition, capacity=capacity, end_id=end_id, id_column=id_column,
        text_column=text_column, keep_ids=keep_ids, id_type="<u2" if short else "<u4",
    )
    columns = pieces.columns
    if keep_ids:
        pieces = pieces.withColumn("__row", F.monotonically_increasing_id())
    # Token ids repeat too far apart for a quick codec, but some are far more common than others.
    pieces = stored(pieces, "pieces", compression="zstd")
    # Rows may lack an id or share it, so pieces of one length are told apart by their row.
    narrow = pieces.select("__row", "length") if keep_ids else pieces
    order = ["__row"] if keep_ids else [id_column, "piece"]
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.sparkContext.broadcast(_lookup(plan_sequences(counts, capacity)))
    numbered = running_totals(narrow, ["length"], order, {"nth": F.lit(1).cast("bigint")})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        # Numbers within a length stay far below 2 to the 50th.
        keys = table[:, 0] << 50 | table[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            number = batch.column("nth_before").to_numpy(zero_copy_only=False)
            found = table[np.searchsorted(keys, length << 50 | number, side="right") - 1]
            nth = number - found[:, 1]
            kept = batch.drop_columns(["nth_before", "nth_total"])
            columns = [*kept.columns, pa.array(found[:, 3] + nth // found[:, 2]), pa.array(found[:, 4] + nth % found[:, 2] * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.drop("nth_before", "nth_total").schema)
    packed = numbered.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
    if not keep_ids:
        return packed.select(*columns, "sequence_id", "offset")
    joined = pieces.join(packed.drop("length"), on="__row").select(*columns, "sequence_id", "offset")

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                ids = pa.array(_as_type(batch.column("ids").to_pylist(), "<u2", "<u4"), pa.binary())
                yield batch.set_column(batch.schema.get_field_index("ids"), "ids", ids)

    return joined.mapInArrow(widen, joined.schema) if short else joined


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and its ``ids``, from ``pack_documents`` with ``keep_ids``."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return parts.select("sequence_id", joined.alias("ids"))
