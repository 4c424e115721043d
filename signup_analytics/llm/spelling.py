"""Group spelling variants: words one letter apart, each led to the common form it stands for.

Near words are found by blocked Gram matrices. A word is a vector of letter counts; one
letter added, left out or replaced moves it by a squared distance of at most two, and the
matrix product of a block of vectors gives all its distances at once. The pairs that remain
are compared letter by letter.

Blocks hold words of one length and the next that share a half: two words one letter apart
agree in the first half of the shorter one or in the rest. So every near pair meets in a
block, while the blocks grow with the vocabulary and not with its square. A half that very
many words share is cut into several blocks, which meet in pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signup_analytics.llm.ordered import stored

# Latin-1 bytes: letters in lower case (A-Z only), everything else a space.
_LOWERED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))
_LETTERS = sorted(set(_LOWERED) - {32})
_PLACES = np.zeros(256, dtype=np.int64)
_PLACES[_LETTERS] = range(len(_LETTERS))

# Distinct words that a task counts before it passes its counts on.
MOST_COUNTED = 200_000
BLOCK = 1_500


def letter_runs(text: str) -> list[bytes]:
    """The runs of A-Z, a-z and U+00C0 to U+00FF in ``text``, as Latin-1, A-Z as a-z."""
    return text.encode("latin-1", "replace").translate(_LOWERED).split()


def count_words(docs: DataFrame, *, text_column: str = "text", least_length: int = 6) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least this length.

    Counts are added up within tasks first, so a very common word moves few rows.
    """

    def passed_on(counts: Counter) -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update([run for run in letter_runs(text.as_py() or "") if len(run) >= least_length])
                if len(counts) > MOST_COUNTED:
                    yield passed_on(counts)
                    counts.clear()
        yield passed_on(counts)

    counted = docs.select(text_column).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _letter_counts(words: list[bytes]) -> np.ndarray:
    """One row of letter counts per word."""
    lengths = [len(word) for word in words]
    letters = _PLACES[np.frombuffer(b"".join(words), dtype=np.uint8)]
    cells = np.repeat(np.arange(len(words)), lengths) * len(_LETTERS) + letters
    counts = np.bincount(cells, minlength=len(words) * len(_LETTERS))
    return counts.reshape(len(words), -1).astype(np.float64)


def slip(short: bytes, long: bytes) -> int | None:
    """Where one replaced or added letter turns ``short`` into ``long``; None if none does.

    ``long`` has the same length or one letter more. Of several places the last counts.
    """
    at = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    added = len(long) - len(short)
    return at if at < len(long) and short[at + 1 - added :] == long[at + 1 :] else None


def near_in_block(words: list[bytes], longer: np.ndarray, keys: np.ndarray, first: np.ndarray, part: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of places in ``words`` that are one letter apart and share a key.

    ``longer`` marks words one letter longer than their block's length, ``first`` keys taken
    from first halves. A pair that shares both halves is given for the first one only.
    Words in different parts meet if there are two parts, otherwise all do.
    """
    vectors = _letter_counts(words)
    size = np.square(vectors).sum(axis=1)
    one = np.flatnonzero(part == part.min())
    other = np.flatnonzero(part == part.max())
    distance = size[one, None] + size[None, other] - 2 * vectors[one] @ vectors[other].T
    close = (distance <= 2) & (keys[one, None] == keys[None, other]) & ~(longer[one, None] & longer[None, other])
    if len(one) == len(words):
        close = np.triu(close, 1)
    for a, b in zip(*(side[place].tolist() for side, place in zip((one, other), np.nonzero(close)))):
        short, long = (a, b) if len(words[a]) <= len(words[b]) else (b, a)
        at = slip(words[short], words[long])
        if at is not None and (at >= len(words[short]) // 2) == first[a]:
            yield a, b


def near_words(words: DataFrame) -> DataFrame:
    """Per ``word`` with near words: ``n_near``, and the most frequent one as ``near`` and its ``near_n``.

    ``words`` has distinct words and their ``n``. Ties go to the smaller word by code points.
    """
    length = F.char_length("word")
    shared = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("length")).withColumns(
        {"longer": F.col("length") < length, "half": F.floor(F.col("length") / 2).cast("int")}
    )

    def key(first: bool, half: Column) -> Column:
        return F.struct(F.lit(first).alias("first"), F.xxhash64("length", F.lit(first), half).alias("key"))

    rest = F.substr(F.col("word"), F.col("half") + F.col("longer").cast("int") + 1)
    keyed = shared.select(
        "word", "n", "longer", F.inline(F.array(key(True, F.substr(F.col("word"), F.lit(1), F.col("half"))), key(False, rest)))
    )
    # Halves are gathered into baskets of a few hundred words; one that overflows is cut.
    baskets = F.greatest(F.lit(1), F.floor(words.agg(F.count(F.lit(1))).scalar() / (BLOCK // 8)))
    keyed = keyed.withColumn("basket", F.pmod("key", baskets))
    parts = keyed.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    dealt = keyed.join(parts, on="basket").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumns({"low": F.least("part", "met"), "high": F.greatest("part", "met")})

    def compare(table: pa.Table) -> pa.Table:
        texts, n = table.column("word").to_pylist(), table.column("n").to_pylist()
        marks = (table.column(name).to_numpy() for name in ("longer", "key", "first", "part"))
        n_near, best = Counter(), {}
        # Two parts that meet have no pairs to find if one of them is empty.
        if table.column("low")[0] == table.column("high")[0] or len(table.column("part").unique()) == 2:
            for pair in near_in_block([text.encode("latin-1") for text in texts], *marks):
                for word, near in (pair, pair[::-1]):
                    n_near[word] += 1
                    best[word] = min(best.get(word, (0, "")), (-n[near], texts[near]))
        return pa.table(
            {
                "word": pa.array([texts[word] for word in n_near], pa.string()),
                "n_near": pa.array(n_near.values(), pa.int64()),
                "near": pa.array([best[word][1] for word in n_near], pa.string()),
                "near_n": pa.array([-best[word][0] for word in n_near], pa.int64()),
            }
        )

    columns = ["word", "n", "longer", "key", "first", "part", "low", "high"]
    found = dealt.select("basket", *columns).groupBy("basket", "low", "high").applyInArrow(
        compare, "word string, n_near bigint, near string, near_n bigint"
    )
    most = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), most.alias("most")).select(
        "word", "n_near", F.col("most.near").alias("near"), (-F.col("most.n")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of its chain of forms, from ``word`` and ``form``.

    Every round doubles the steps taken. A form is several times as frequent as its word, so
    chains are short and never close.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, on="root", how="left"), "roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return roots


def group_variants(
    docs: DataFrame, *, text_column: str = "text", least_length: int = 6, least_count: int = 5, times: int = 5
) -> DataFrame:
    """Every common word of the texts with the form it is a variant of.

    Words are runs of letters (A-Z, a-z and U+00C0 to U+00FF; A-Z count as a-z) of at least
    ``least_length`` letters that occur ``least_count`` times or more. Returns ``word``,
    ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Near words are one added, missing or
    replaced letter apart. ``form`` is the most frequent near word (ties: the first by code
    points) if it is at least ``times`` (2 or more) as frequent, else null; ``root`` is the
    end of the chain of forms, the word itself if it has none.

    Null and empty texts have no words; repeated rows count each time; an empty table gives
    no rows, and other columns are ignored.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead back to their words")
    counted = count_words(docs, text_column=text_column, least_length=least_length)
    words = stored(counted.where(F.col("n") >= least_count), "words")
    near = words.join(near_words(words), on="word", how="left")
    is_form = F.col("near_n") >= times * F.col("n")
    formed = stored(
        near.select(
            "word", F.when(is_form, F.col("near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )
    rooted = formed.join(_roots(formed.where("form is not null")), on="word", how="left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
