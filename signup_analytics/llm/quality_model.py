"""A quality classifier: regularised quadratic discriminant over document statistics.

Each class is a normal distribution over transformed statistics of a text (lengths, shares
of kinds of characters, repetition). Its covariance is shrunk towards the pooled variances,
so it can be inverted even where a class never varies. The score compares the two log
densities by Mahalanobis distance, with each class's Cholesky factor computed once.

Class means and covariances come from sums over all labelled rows, added up by Spark; only
those sums, whose number does not depend on the data, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signup_analytics.llm.ordered import stored

KINDS = ("lower", "upper", "digit", "space", "symbol", "exclamation", "bar", "stop", "other", "high")
_KIND_OF_BYTE = np.full(256, KINDS.index("other"), dtype=np.uint8)
_KIND_OF_BYTE[128:] = KINDS.index("high")
for _kind, _characters in {
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "space": " \t\n\v\f\r",
    "symbol": "#*$%&<>",
    "exclamation": "!",
    "bar": "|",
    "stop": ".,;:?",
}.items():
    _KIND_OF_BYTE[[ord(c) for c in _characters]] = KINDS.index(_kind)

KINDS_USED = ("upper", "digit", "symbol", "exclamation", "bar", "stop", "other")
STATISTICS = ("log_words", "word_length", *KINDS_USED, "repeated_next", "repeated_words", "repeated_lines")


def text_statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for one text; all 0 for a null or empty one.

    Shares enter as square roots, which brings skewed shares closer to a normal shape.
    """
    words = text.split() if text else []
    if not words:
        return [0.0] * len(STATISTICS)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    count = dict(zip(KINDS, np.bincount(_KIND_OF_BYTE[data], minlength=len(KINDS)).tolist()))
    n = len(words)
    solid = len(data) - count["space"] or 1
    lines = text.split("\n")
    # The constants damp shares in short texts, where a single character weighs much.
    return [
        math.log1p(n),
        math.log((solid + 60) / (n + 12)),
        *[math.sqrt(count[kind] / (solid + 60)) for kind in KINDS_USED],
        math.sqrt(sum(map(str.__eq__, words, words[1:])) / (n + 12)),
        math.sqrt((n - len(set(words))) / (n + 12)) / math.log1p(n + 12),
        math.sqrt((len(lines) - len(set(lines))) / (len(lines) + 4)),
    ]


def with_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``statistics`` of every document, read in one pass over the texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=[id_column, "statistics"]
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(measure, f"`{id_column}` {kind}, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log determinants of the bad (0) and good (1) class."""

    means: tuple[np.ndarray, np.ndarray]
    whitening: tuple[np.ndarray, np.ndarray]
    log_scale: tuple[float, float]
    log_odds: float
    temperature: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        density = []
        for mean, whiten, log_scale in zip(self.means, self.whitening, self.log_scale):
            density.append(-0.5 * np.square((rows - mean) @ whiten.T).sum(axis=1) - log_scale)
        logit = (density[1] - density[0] + self.log_odds) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logit, -700, 700)))


def fit(
    labelled: DataFrame, label_column: str = "quality", shrinkage: float = 0.1, temperature: float = 4.0
) -> QualityModel:
    """Fit the model to all rows of ``labelled``: ``statistics`` and a label of 0 or 1.

    Rows with another label or none are left out. A class without rows takes the moments
    of the other; with no rows at all every document scores 0.5. ``shrinkage`` is the share
    of the pooled variances in each class covariance; ``temperature`` divides the log odds,
    which are too sure of themselves as the statistics are not quite normal.
    """
    size = len(STATISTICS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + size, 1 + size))
        for batch in batches:
            labels = np.asarray(batch.column(0).to_pylist())
            rows = np.array(batch.column(1).to_pylist(), dtype=float).reshape(-1, size)
            rows = np.column_stack([np.ones(len(rows)), rows])
            for label in (0, 1):
                own = rows[labels == label]
                sums[label] += own.T @ own
        yield pa.RecordBatch.from_pydict({"place": np.arange(sums.size), "total": sums.ravel()})

    used = labelled.where(F.col(label_column).isin(0, 1)).select(F.col(label_column).cast("int"), "statistics")
    totals = used.mapInArrow(add_up, "place bigint, total double").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros(2 * (1 + size) ** 2)
    for row in totals.collect():
        sums[row["place"]] = row["total"]
    sums = sums.reshape(2, 1 + size, 1 + size)

    counts = sums[:, 0, 0].copy()
    for label in (0, 1):
        if not counts[label]:
            sums[label] = sums[1 - label]
    means = [s[0, 1:] / max(s[0, 0], 1) for s in sums]
    spreads = [s[1:, 1:] / max(s[0, 0], 1) - np.outer(m, m) for s, m in zip(sums, means)]
    pooled = np.diag((spreads[0] + spreads[1]).diagonal() / 2 + 1e-6)
    factors = [np.linalg.cholesky((1 - shrinkage) * s + shrinkage * pooled) for s in spreads]
    return QualityModel(
        means=(means[0], means[1]),
        whitening=(np.linalg.inv(factors[0]), np.linalg.inv(factors[1])),
        log_scale=(float(np.log(factors[0].diagonal()).sum()), float(np.log(factors[1].diagonal()).sum())),
        log_odds=math.log((counts[1] + 1) / (counts[0] + 1)),
        temperature=temperature,
    )


def score(measured: DataFrame, model: QualityModel, id_column: str = "doc_id") -> DataFrame:
    """``id_column`` and ``score`` (0 to 1, higher is better) for rows with ``statistics``."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column(1).to_pylist(), dtype=float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(rows))], names=[id_column, "score"])

    kind = measured.schema[id_column].dataType.simpleString()
    return measured.select(id_column, "statistics").mapInArrow(rate, f"`{id_column}` {kind}, score double")


def score_documents(
    docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Fit on ``labels`` (``id_column`` and ``quality``) and score every row of ``docs``.

    Only the text enters a score, so equal texts score alike. Null and empty texts get the
    score of a text without words. The statistics are stored once and read for both the fit
    and the scores. An empty table gives no rows; other columns are ignored.
    """
    measured = stored(with_statistics(docs, id_column, text_column), "statistics")
    known = labels.select(id_column, "quality").where(F.col("quality").isNotNull())
    return score(measured, fit(measured.join(known, on=id_column)), id_column)
