"""Find secrets in texts: known shapes, and strings that pass a battery of randomness tests.

Long runs of key characters with letters in them are tested for randomness in the encoding
they seem to be in: a chi-squared test that all symbols are equally likely, a runs
test and a serial-correlation test, combined by Fisher's method. A generated key passes;
ordinary strings mostly fail, but the shorter they are, the more of them pass by chance.

How many do is measured on the corpus itself. Short words from anywhere in a text, run
together, go through the same tests as decoys. For each class of lengths, the least combined p-value is
chosen at which the share of false finds expected from the decoys stays below a limit, and
classes without such a value report nothing. A class with few decoys is judged by those of
all classes. Runs without digits, among which long words
are common, are judged apart from those with digits. Every string counts once, however
often it is copied.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signup_analytics.llm.ordered import stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Only padding may follow a value, so that the value in NAME=value is a run of its own.
RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:=+(?![A-Za-z0-9+/_=-]))?")
SHORT_WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{1,15}(?![A-Za-z0-9+/_=-])")

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()
ENCODINGS = tuple(
    {symbol: place for place, symbol in enumerate(alphabet)}
    for alphabet in (
        _DIGITS + "abcdef",
        _DIGITS + "ABCDEF",
        _LOWER,
        _UPPER + "234567",
        _DIGITS + _LOWER,
        _UPPER + _LOWER,
        _DIGITS + _UPPER + _LOWER,
        _UPPER + _LOWER + _DIGITS + "+/",
        _UPPER + _LOWER + _DIGITS + "-_",
    )
)
# Lengths from which a class of lengths starts, and steps on the scale of p-values.
LENGTHS = (16, 20, 24, 32, 40, 64)
LEVELS = 20
FEWEST_DECOYS = 30


def _tail(z: float) -> float:
    return max(0.5 * math.erfc(z / math.sqrt(2)), 1e-300)


def randomness(text: str) -> float:
    """Combined p-value, near 0 for strings that are not random in their encoding."""
    body = text.rstrip("=")
    symbols = set(body)
    alphabet = next((e for e in ENCODINGS if symbols <= e.keys()), None)
    n = len(body)
    if alphabet is None or n < 8:
        return 0.0
    size, places = len(alphabet), [alphabet[c] for c in body]

    chi = size / n * sum(k * k for k in Counter(places).values()) - n
    uniform = _tail((chi - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n))

    high = [place * 2 >= size for place in places]
    above = sum(high)
    below = n - above
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mean = 1 + 2 * above * below / n
    variance = (mean - 1) * (mean - 2) / (n - 1)
    mixed = min(1.0, 2 * _tail(abs(runs - mean) / math.sqrt(variance))) if variance > 0 else 1e-300

    centre = sum(places) / n
    moved = [place - centre for place in places]
    spread = sum(x * x for x in moved)
    serial = sum(x * y for x, y in zip(moved, moved[1:])) / spread if spread else 1.0
    apart = min(1.0, 2 * _tail(abs(serial + 1 / n) * math.sqrt(n)))

    half = -math.log(uniform) - math.log(mixed) - math.log(apart)
    return math.exp(-half) * (1 + half + half * half / 2)


def _length_class(length: int) -> int:
    return sum(length >= start for start in LENGTHS) - 1


def decoy(text: str) -> str | None:
    """Short words of a text, run together to the length at which some class starts.

    They are taken from a place drawn by checksum on, if need be up to the end and then from
    the beginning.
    """
    drawn = zlib.crc32(text.encode("utf-8", "surrogatepass"))
    length = LENGTHS[drawn % len(LENGTHS)]
    start = drawn // len(LENGTHS) % max(len(text), 1)
    joined = ""
    for match in chain(SHORT_WORD.finditer(text, start), SHORT_WORD.finditer(text, 0, start)):
        joined += match[0]
        if len(joined) >= length:
            return joined[:length].lower()
    return None


def _tested(body: str, start: int, end: int, is_decoy: bool) -> dict:
    return {
        "start": start,
        "end": end,
        "lengths": _length_class(len(body)),
        "level": min(int(randomness(body) * LEVELS), LEVELS - 1),
        "decoy": is_decoy,
        "digits": any(c.isdigit() for c in body),
        "key": int.from_bytes(blake2b(body.encode(), digest_size=8).digest(), signed=True),
    }


def scan_text(text: str) -> tuple[list[dict], list[dict]]:
    """Known secrets of a text, and its long runs and a decoy with their test results.

    Matches of a kind do not overlap; places are code points, ends exclusive.
    """
    known, tested = [], []
    lowered = text.lower()
    if any(word in lowered for word in ("passw", "secret", "token", "key")):
        known += [(0, m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    runs = [(m.start(), m.end()) for m in RUN.finditer(text)]
    if runs:
        known += [(1, m.start(), m.end()) for m in ACCESS.finditer(text)]
        known += [(2, m.start(), m.end()) for m in HEX.finditer(text)]
    for start, end in runs:
        body = text[start:end]
        if any(c.isalpha() for c in body) and not any(s < end and start < e for _, s, e in known):
            tested.append(_tested(body, start, end, False))
    if ordinary := decoy(text):
        tested.append(_tested(ordinary, 0, 0, True))
    return [{"kind": k, "start": s, "end": e} for k, s, e in known], tested


def _scanned(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    known = "array<struct<kind:int,start:int,end:int>>"
    tested = "array<struct<start:int,end:int,lengths:int,level:int,decoy:boolean,digits:boolean,key:bigint>>"
    kind = docs.schema[id_column].dataType.simpleString()
    place = [("start", pa.int32()), ("end", pa.int32())]
    known_type = pa.list_(pa.struct([("kind", pa.int32()), *place]))
    tested_type = pa.list_(
        pa.struct(
            [
                *place, ("lengths", pa.int32()), ("level", pa.int32()), ("decoy", pa.bool_()),
                ("digits", pa.bool_()), ("key", pa.int64()),
            ]
        )
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([known for known, _ in found], known_type),
                    pa.array([tested for _, tested in found], tested_type),
                ],
                names=[id_column, "known", "tested"],
            )

    return docs.select(id_column, text_column).mapInArrow(scan, f"`{id_column}` {kind}, known {known}, tested {tested}")


def least_levels(counts: dict[tuple[int, int, bool], int], most_false: float) -> list[int]:
    """Per class of lengths, the level from which finds are reported; ``LEVELS`` for none.

    ``counts`` has the number of strings by class, level and decoy. The chance that an
    ordinary string reaches a level comes from the decoys of the same class, which have its
    least length and so err on the side of too many false finds.
    """
    chosen = []
    pooled = [sum(counts.get((lengths, v, True), 0) for lengths in range(len(LENGTHS))) for v in range(LEVELS)]
    for lengths in range(len(LENGTHS)):
        decoys = [counts.get((lengths, v, True), 0) for v in range(LEVELS)]
        decoys = decoys if sum(decoys) >= FEWEST_DECOYS else pooled
        tested = [counts.get((lengths, v, False), 0) for v in range(LEVELS)]
        least = LEVELS
        for level in range(1, LEVELS):
            passing = sum(tested[level:])
            chance = (sum(decoys[level:]) + 1) / (sum(decoys) + 1)
            # Strings below the level are ordinary; others like them may have passed by chance.
            ordinary = min(sum(tested), (sum(tested[:level]) + 1) / max(1 - chance, 1e-9))
            if passing and chance * ordinary <= most_false * passing:
                least = level
                break
        chosen.append(least)
    return chosen


def find_secrets(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", most_false: float = 0.05
) -> DataFrame:
    """Per document, ``id_column`` and ``secrets``: an array of (start, kind, end), sorted.

    ``kind`` is a place in ``KINDS``. ``most_false`` limits the expected share of ordinary
    strings among the random finds. A null text counts as empty and has no secrets;
    repeated rows are scanned separately; an empty table gives no rows.
    """
    scanned = stored(_scanned(docs, id_column, text_column), "secrets")
    strings = scanned.select(F.explode("tested").alias("t")).select("t.lengths", "t.level", "t.decoy", "t.digits", "t.key")
    rows = strings.distinct().groupBy("lengths", "level", "decoy", "digits").count().collect()

    def least(digits: bool) -> Column:
        """The least level per class, for runs with or without digits."""
        used = [row for row in rows if row["decoy"] or row["digits"] == digits]
        counts = {(row["lengths"], row["level"], row["decoy"]): row["count"] for row in used}
        return F.array(*[F.lit(level) for level in least_levels(counts, most_false)])

    def span(start: Column, kind: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"))

    random = F.filter("tested", lambda t: ~t["decoy"] & (t["level"] >= F.get(F.when(t["digits"], least(True)).otherwise(least(False)), t["lengths"])))
    spans = F.concat(
        F.transform("known", lambda s: span(s["start"], s["kind"], s["end"])),
        F.transform(random, lambda t: span(t["start"], F.lit(KINDS.index("random")), t["end"])),
    )
    return scanned.select(id_column, F.array_sort(spans).alias("secrets"))


def spans_text(secrets: Column) -> Column:
    """``kind:start:end`` of every secret, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(
        F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def redact(docs: DataFrame, secrets: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by ``[secret]``; ids must be unique.

    Overlapping secrets become one mark. Texts without secrets stay as they are.
    """
    marked = secrets.where(F.size("secrets") > 0).select(id_column, F.col("secrets").alias("__secrets"))
    text = F.col(text_column)
    state = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    cleaned = F.aggregate(
        "__secrets",
        state,
        lambda acc, s: F.struct(
            F.when(s["start"] < acc["at"], acc["out"])
            .otherwise(
                F.concat(acc["out"], text.substr(acc["at"] + 1, s["start"] - acc["at"]), F.lit("[secret]"))
            )
            .alias("out"),
            F.greatest(acc["at"], s["end"]).alias("at"),
        ),
        lambda acc: F.concat(acc["out"], text.substr(acc["at"] + 1, F.char_length(text))),
    )
    joined = docs.join(marked, on=id_column, how="left")
    return joined.withColumn(text_column, F.when(F.col("__secrets").isNull(), text).otherwise(cleaned)).select(
        *docs.columns
    )
