"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key, ``-ln(u) / weight`` with ``u`` hashed from its id,
so documents of higher quality tend to come first (Efraimidis and Spirakis). Within a
source, documents are taken in key order until the source's word budget is used up. A
budget above the source's size first takes every document once per complete epoch and
selects only what remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signup_analytics.llm.ordered import running_totals
from signup_analytics.llm.texts import SYMBOL_PATTERN, source_key, uniform, word_count


def plain_text_weight(text: Column) -> Column:
    """Quality weight from 0.05 to 1: lower the more symbols such as # or | a text has."""
    length = F.greatest(F.char_length(text), F.lit(1))
    symbols = length - F.char_length(F.regexp_replace(text, SYMBOL_PATTERN, ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 5 * symbols / length), F.lit(1.0))


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float
) -> DataFrame:
    """Word budgets per source: ``__source`` and ``target``.

    ``sizes`` has ``__source`` (see ``source_key``) and ``size``. Sources in code point
    order, the null source last, weigh ``weights``, repeating. Together they get ``share``
    of all words; a source stops at ``most_epochs`` times its size, and what it leaves is
    shared among the others by weight, until none is above.

    That end state is ``min(cap, level * weight)`` for one common level. Sorted by
    cap / weight, a source is capped if the level at which it fills costs no more than
    there is to give.
    """
    sources = sizes.groupBy("__source").agg(F.sum("size").alias("__words"))
    sources = sources.withColumn("__last", F.col("__source") == "")
    numbered = running_totals(sources, [], ["__last", "__source"], {"nth": F.lit(1).cast("bigint")})
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("nth_before") % len(weights) + 1).cast("int")
    )
    capped = numbered.select(
        "__source", weight.alias("__weight"), (F.col("__words") * F.lit(float(most_epochs))).alias("__cap")
    ).withColumn("__level", F.col("__cap") / F.col("__weight"))
    filled = running_totals(
        capped, [], ["__level", "__source"], {"cap": F.col("__cap"), "weight": F.col("__weight")}
    )
    to_give = F.col("cap_total") * F.lit(min(share, most_epochs) / most_epochs)
    heavier = F.col("weight_total") - F.col("weight_before") - F.col("__weight")
    full = F.col("cap_before") + F.col("__cap") + F.col("__level") * heavier <= to_give
    filled = filled.withColumns({"__full": full, "__give": to_give})
    level = filled.agg(
        (F.max("__give") - F.coalesce(F.sum(F.when(F.col("__full"), F.col("__cap"))), F.lit(0.0)))
        / F.sum(F.when(~F.col("__full"), F.col("__weight")))
    ).scalar()
    target = F.when(F.col("__full"), F.col("__cap")).otherwise(
        F.least("__cap", F.col("__weight") * level)
    )
    return filled.select("__source", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    *,
    share: float = 1.0,
    most_epochs: float = 2.0,
    quality: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    drawn_by: Column | None = None,
    seed: int = 11,
) -> DataFrame:
    """Per document, how often the mix takes it.

    Returns ``id_column``, ``size`` (words of the text), ``source_size`` and ``target``
    (words of its source: there, and wanted) and ``copies``. ``quality`` is the sampling
    weight, above 0; by default ``plain_text_weight``. ``drawn_by`` is what the random draw
    is hashed from, by default the id. The document at the end of a budget
    is taken if at least half of it fits, so a source misses its target by half a document
    at most. A null or empty text has size 0. Repeated rows are separate documents that
    draw the same key. An empty table gives no rows. Other columns are ignored.
    """
    text = F.col(text_column)
    sizes = docs.select(
        F.col(id_column).alias("__id"),
        source_key(F.col(source_column)).alias("__source"),
        word_count(text).alias("size"),
        (-F.ln(uniform(F.lit(seed), F.col(id_column) if drawn_by is None else drawn_by)) / (quality if quality is not None else plain_text_weight(text))).alias("__key"),
    )
    targets = source_targets(sizes, weights, share, most_epochs)
    ordered = running_totals(
        sizes, ["__source"], ["__key", "__id"], {"words": F.col("size")}, group_facts=targets
    )
    epochs = F.when(F.col("words_total") > 0, F.floor(F.col("target") / F.col("words_total"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("words_total")
    selected = (rest > 0) & (F.col("words_before") + F.col("size") / 2 <= rest)
    return ordered.select(
        F.col("__id").alias(id_column),
        "size",
        F.col("words_total").alias("source_size"),
        "target",
        (epochs + selected.cast("int")).cast("int").alias("copies"),
    )


def take_copies(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as ``mix`` takes it. Ids must be unique."""
    copies = mix.where("copies > 0").select(id_column, F.col("copies").alias("__copies"))
    return docs.join(copies, on=id_column).withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))
    ).select(*docs.columns)
