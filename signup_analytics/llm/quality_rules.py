"""Quality rules for every document: base counts, and likeness to trusted texts.

Likeness is a log-likelihood ratio. Words and word pairs are hashed into buckets; one
multinomial over the buckets is counted from trusted texts, one from the whole corpus, and
a document scores the mean of log(trusted / corpus) over its own words and pairs. Texts
made of n-grams that trusted texts lack score well below 0.

All of it runs in built-in expressions on the words of one document at a time; only the
bucket counts are shuffled.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signup_analytics.llm.texts import SPACE_PATTERN, SYMBOL_PATTERN, WORD_PATTERN

# Buckets for the n-grams of all texts: several per trusted text, within these limits. More
# would have to leave the plan for a table, which every n-gram of the corpus would have to meet.
FEWEST_BUCKETS = 1 << 13
MOST_BUCKETS = 1 << 15
BUCKETS_PER_TEXT = 8
REPEAT_WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Clean texts score close to 0, texts with symbols, capitals or tables in them well below.
LEAST_LIKENESS = -0.08


def _words(text: Column) -> Column:
    """The words of a text, as an array; empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _joined(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places on: hashes of runs twice as long.

    At the end, where there is none, the hash stands alone.
    """
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def _bucket(value: Column, buckets: int) -> Column:
    return F.pmod(value, F.lit(buckets)).cast("int")


def bucket_weights(
    docs: DataFrame, trusted: DataFrame, *, id_column: str, text_column: str, buckets: int
) -> list[float]:
    """log(trusted share / corpus share) of every bucket, each count raised by 1.

    Every document counts for the corpus; those whose id is in ``trusted`` count for the
    trusted texts as well. The result has one number per bucket, whatever the size of the
    corpus.
    """
    grams = F.transform(
        _once(_hashes(_words(F.col(text_column))), lambda hashes: F.concat(hashes, _joined(hashes, 1))),
        lambda h: _bucket(h, buckets).cast("smallint"),
    )

    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.explode("__grams").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias(name))

    # Only bucket numbers move to meet the trusted ids, in the same way for few and for many.
    numbered = docs.select(id_column, grams.alias("__grams"))
    good = numbered.join(trusted.select(id_column).distinct().hint("shuffle_hash"), on=id_column, how="left_semi")
    counts = count(numbered, "all").join(count(good, "good"), on="bucket", how="left").na.fill(0, ["good"]).collect()
    found = {row["bucket"]: row for row in counts}
    n_all = sum(row["all"] for row in counts) + buckets
    n_good = sum(row["good"] for row in counts) + buckets
    ratios = []
    for bucket in range(buckets):
        row = found.get(bucket)
        in_good, in_all = (row["good"] + 1, row["all"] + 1) if row else (1, 1)
        ratios.append(math.log(in_good / n_good) - math.log(in_all / n_all))
    return ratios


def _repeated_words(runs: Column, window: int) -> Column:
    """Number of words that lie in a run of ``window`` words found twice or more.

    ``runs`` has the 64-bit hash of the run at each word. Sorted with their places, equal
    hashes are neighbours; each repeated run then adds the words up to the next one.
    """

    def places(rows: Column) -> Column:
        def same(row: Column, place: Column) -> Column:
            return F.coalesce(F.get(rows, place)["h"] == row["h"], F.lit(False))

        return F.array_sort(
            F.transform(F.filter(rows, lambda r, k: same(r, k - 1) | same(r, k + 1)), lambda r: r["i"])
        )

    ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    covered = F.aggregate(
        _once(ordered, places),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda acc, i: F.struct(
            (i + window).alias("end"), (acc["words"] + i + window - F.greatest(acc["end"], i)).alias("words")
        ),
        lambda acc: acc["words"],
    )
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered).otherwise(0)


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    def count(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.when(F.contains(text, F.lit("\n")), _once(lines, count)).otherwise(0)


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    buckets: int | None = None,
    least_likeness: float = LEAST_LIKENESS,
) -> DataFrame:
    """Per document: base counts, ``likeness``, ``base_failed`` and ``kept``.

    ``trusted`` has the ids of texts known to be good. A document fails the base rules with
    fewer than 20 words, or if more than 30 % of its words are in runs of 8 words that repeat. It is kept if it passes them and
    its likeness reaches ``least_likeness``. A null or empty text has no words, a likeness
    of 0, and fails. Equal texts get equal results; an empty table gives no rows.
    """
    if buckets is None:
        wanted = BUCKETS_PER_TEXT * trusted.count()
        buckets = min(max(1 << wanted.bit_length(), FEWEST_BUCKETS), MOST_BUCKETS)
    ratios = bucket_weights(docs, trusted, id_column=id_column, text_column=text_column, buckets=buckets)
    weights = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = docs.select(F.col(id_column), text.alias("__text"), _words(text).alias("__words"))
    joined = F.array_join("__words", "")

    def mean_weight(hashes: Column, pairs: Column) -> Column:
        def total(values: Column) -> Column:
            return F.aggregate(values, F.lit(0.0), lambda acc, h: acc + F.get(weights, _bucket(h, buckets)))

        return (total(hashes) + total(pairs)) / F.greatest(2 * F.size(hashes), F.lit(1))

    def from_pairs(hashes: Column, pairs: Column) -> Column:
        fours = _once(pairs, lambda twos: _joined(twos, 2))
        eights = _once(fours, lambda runs: _joined(runs, 4))
        whole = F.slice(eights, 1, F.greatest(F.size(hashes) - (REPEAT_WINDOW - 1), F.lit(0)))
        return F.struct(
            _once(whole, lambda runs: _repeated_words(runs, REPEAT_WINDOW)).alias("repeated"),
            mean_weight(hashes, pairs).alias("likeness"),
        )

    by_hash = _once(
        _hashes(F.col("__words")),
        lambda hashes: _once(_joined(hashes, 1), lambda pairs: from_pairs(hashes, pairs)),
    )
    counted = words.select(
        id_column,
        F.size("__words").cast("bigint").alias("n_words"),
        F.char_length(joined).cast("bigint").alias("word_chars"),
        (F.char_length(joined) - F.char_length(F.regexp_replace(joined, SYMBOL_PATTERN, "")))
        .cast("bigint")
        .alias("n_symbols"),
        _repeated_lines(F.col("__text")).cast("bigint").alias("n_dup_lines"),
        by_hash.alias("__by_hash"),
    ).select(
        "*",
        F.col("__by_hash.repeated").cast("bigint").alias("n_repeat_words"),
        F.col("__by_hash.likeness").alias("likeness"),
    ).drop("__by_hash")
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("likeness") >= least_likeness)
    )


def trusted_ids(labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The ids of all documents labelled good."""
    return labels.where("quality = 1").select(id_column).distinct()
