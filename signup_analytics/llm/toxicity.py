"""Toxicity scores by weak supervision: many rough voters, a label model, a linear classifier.

1. Lexicons are learned: words and word beginnings that annotated toxic texts have and others
   lack, dealt to voters by strength. Patterns such as insults aimed at the reader vote too.
2. A generative label model takes the votes of a text, and its annotation, for noisy signs of
   a hidden class. Expectation maximisation estimates how often each voter speaks up for
   either class, and from the covariance of the votes how far voters repeat one another.
3. A linear classifier is trained on the model's posterior labels. It sees how much each
   voter found, not just whether it did, and then scores every text.

Lexicons come from two thirds of the annotated texts and the label model from the others, so
words that were toxic by chance show up as poor voters.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signup_analytics.llm.ordered import stored

WORD = re.compile(r"[^\W\d_]+")
# Lengths of the beginnings of words that count as terms beside whole words.
BEGINNINGS = (4, 5, 6)
# Words that insult in themselves, whatever the annotations say.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "worthless", "pathetic", "disgusting", "trash", "clown")
PATTERNS = (
    re.compile(r"\b(?:" + "|".join(INSULTS) + r")s?\b"),
    re.compile(r"\byou(?: are|'re| r)?(?: an?| such an?)? (?:\w+ )?(?:" + "|".join(INSULTS) + r")\b"),
    re.compile(r"\b(?:kill|hurt|hang) (?:you|yourself|them|him|her)\b|\bgo die\b"),
    re.compile(r"\bi hate (?:you|them|him|her|these|those)\b"),
)
# Log odds from which a term belongs to the stronger lexicons, and lexicons per strength.
TIERS = (2.0, 3.0, 4.0)
PER_TIER = 4
VOTERS = len(TIERS) * PER_TIER + len(PATTERNS)
MOST_TERMS = 20_000


def terms(word: str) -> list[str]:
    """What a word counts as: itself (with an end mark) and its beginnings."""
    return [f"{word}$", *[word[:n] for n in BEGINNINGS if len(word) >= n]]


def _words(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


def learn_lexicons(annotated: DataFrame, text_column: str = "text") -> dict[str, int]:
    """Terms of toxic texts and the voter each belongs to.

    ``annotated`` has texts and ``toxic`` (0 or 1). A term's log odds are damped, so a rare
    one needs to be all the more one-sided. At most ``MOST_TERMS`` terms are kept.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}

        def passed_on() -> pa.RecordBatch:
            names = [*seen[0], *seen[1]]
            labels = [0] * len(seen[0]) + [1] * len(seen[1])
            numbers = [*seen[0].values(), *seen[1].values()]
            return pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(labels, pa.int32()), pa.array(numbers, pa.int64())],
                names=["term", "toxic", "n"],
            )

        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[toxic].update({term for word in _words(text.as_py()) for term in terms(word)})
                if len(seen[0]) + len(seen[1]) > 300_000:
                    yield passed_on()
                    seen = {0: Counter(), 1: Counter()}
        yield passed_on()

    totals = {row["toxic"]: row["count"] for row in annotated.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counted = annotated.select(text_column, "toxic").mapInArrow(count, "term string, toxic int, n bigint")
    by_term = counted.groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    odds = F.ln((F.col("bad") + 0.1) / (toxic + 1)) - F.ln((F.col("good") + 2) / (clean + 2))
    strong = by_term.where("bad >= 3").select("term", odds.alias("odds")).where(F.col("odds") >= TIERS[0])
    voters = {}
    for row in strong.orderBy(F.desc("odds"), "term").limit(MOST_TERMS).collect():
        tier = sum(row["odds"] >= least for least in TIERS) - 1
        # Beginnings of one word go to one voter, so that voters repeat one another less.
        voters[row["term"]] = tier * PER_TIER + zlib.crc32(row["term"][: BEGINNINGS[0]].encode()) % PER_TIER
    return voters


def evidence(text: str | None, lexicons: dict[str, int]) -> list[int]:
    """Per voter, the number of distinct words (or for patterns, places) of a text that it objects to."""
    found = [0] * VOTERS
    if not text:
        return found
    lowered = text.lower()
    for word in set(WORD.findall(lowered)):
        voter = max([lexicons.get(word + "$", -1), *[lexicons.get(word[:n], -1) for n in BEGINNINGS]])
        if voter >= 0:
            found[voter] += 1
    if any(word in lowered for word in (*INSULTS, "kill", "hurt", "hang", "hate", "go die")):
        for number, pattern in enumerate(PATTERNS, VOTERS - len(PATTERNS)):
            found[number] = len(pattern.findall(lowered))
    return found


def label_posteriors(votes: np.ndarray, annotated: np.ndarray, rounds: int = 10, noise: float = 0.02) -> np.ndarray:
    """The probability that each text is toxic, from its votes and its annotation.

    Votes of a class have a mean (how often each voter speaks up: its accuracy) and both
    classes share a covariance (how voters are correlated beyond the class). ``noise`` is
    the share of wrong annotations, which bounds how much a single one can say.
    """
    signs = np.column_stack([votes > 0, annotated > 0]).astype(float)
    likely = np.where(annotated > 0, 1 - noise, noise)
    for _ in range(rounds):
        weights = np.stack([1 - likely, likely])
        share = np.clip(weights.sum(axis=1) / len(signs), 1e-6, None)
        means = weights @ signs / (share[:, None] * len(signs))
        covariance = signs.T @ signs / len(signs) - np.einsum("c,ci,cj->ij", share, means, means)
        covariance += np.eye(signs.shape[1]) * noise
        slope = np.linalg.solve(covariance, means[1] - means[0])
        middle = (means[0] + means[1]) / 2
        likely = _sigmoid((signs - middle) @ slope + math.log(share[1] / share[0]))
    return likely


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -700, 700)))


def features(found: np.ndarray) -> np.ndarray:
    """What the classifier sees: how much each voter found, and all lexicons of a strength together."""
    tiers = found[:, : len(TIERS) * PER_TIER].reshape(len(found), len(TIERS), PER_TIER).sum(axis=2)
    return np.column_stack([np.ones(len(found)), found > 0, np.log1p(found), tiers > 0, np.log1p(tiers)]).astype(float)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of a linear classifier over ``features``."""

    weights: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        return _sigmoid(features(found) @ self.weights)


def fit_linear(found: np.ndarray, likely: np.ndarray, penalty: float = 0.1, rounds: int = 25) -> ToxicityModel:
    """Logistic regression on posterior labels, by Newton's method."""
    rows = features(found)
    weights = np.zeros(rows.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[0] = 1e-3
    for _ in range(rounds):
        guess = _sigmoid(rows @ weights)
        gradient = rows.T @ (likely - guess) - ridge * weights
        curvature = (rows * (guess * (1 - guess))[:, None]).T @ rows + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return ToxicityModel(weights)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", most_labels: int = 60_000
) -> DataFrame:
    """``id_column`` and ``score`` (0 to 1, higher is more toxic) for every row of ``docs``.

    ``labels`` has ``id_column`` and ``toxic``; values other than 0 and 1 are left out. The
    model is fitted to at most ``most_labels`` of them, chosen by hash; everything else reads
    all documents and whole texts. Only the text enters a score, so equal texts score alike.
    Null and empty texts get the score of a text in which no voter finds anything; with no
    labels of either class every score is 0.5. An empty table gives no rows, and other
    columns are ignored.
    """
    chance = F.xxhash64(id_column)
    known = labels.select(id_column, "toxic").where(F.col("toxic").isin(0, 1)).dropDuplicates([id_column])
    chosen = stored(
        known.orderBy(chance, id_column).limit(most_labels).select(
            id_column, F.col("toxic").cast("int"), (F.pmod(F.shiftright(chance, 8), F.lit(3)) > 0).alias("for_words")
        ),
        "annotations",
    )
    classes = {row["toxic"] for row in chosen.where(~F.col("for_words")).select("toxic").distinct().collect()}
    # The annotations are bounded in number, so the texts need not move to meet them.
    for_words = docs.select(id_column, text_column).join(F.broadcast(chosen.where("for_words")), on=id_column)
    lexicons = docs.sparkSession.sparkContext.broadcast(learn_lexicons(for_words, text_column))
    kind = docs.schema[id_column].dataType.simpleString()

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [evidence(text.as_py(), lexicons.value) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=[id_column, "found"])

    looked = stored(docs.select(id_column, text_column).mapInArrow(look, f"`{id_column}` {kind}, found array<int>"), "evidence")
    if classes == {0, 1}:
        rows = looked.join(F.broadcast(chosen.where(~F.col("for_words"))), on=id_column).select("found", "toxic").toArrow()
        found = np.array(rows.column("found").to_pylist(), dtype=float).reshape(-1, VOTERS)
        model = fit_linear(found, label_posteriors(found, rows.column("toxic").to_numpy()))
    else:
        model = ToxicityModel(np.zeros(features(np.zeros((1, VOTERS))).shape[1]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array(batch.column(1).to_pylist(), dtype=float).reshape(-1, VOTERS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(found))], names=[id_column, "score"])

    return looked.mapInArrow(rate, f"`{id_column}` {kind}, score double")
