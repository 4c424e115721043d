"""Spelling variants, hard negatives and toxicity scores against brute force. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from signup_analytics.llm import hard_negatives, queries, spelling, toxicity

STEMS = "window garden bridge quietly straße ñandúes élégant mountain gardens".split()


def misspelt(draw: random.Random, word: str) -> str:
    at = draw.randrange(len(word))
    return draw.choice([word[:at] + word[at + 1 :], word[:at] + draw.choice("aeé") + word[at:], word[:at] + "o" + word[at + 1 :]])


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(2)
    words = [draw.choice(STEMS) for _ in range(3_000)]
    words += [misspelt(draw, draw.choice(STEMS)) for _ in range(1_500)]
    # A chain of forms.
    words += ["lantxrm"] * 2 + ["lantxrn"] * 4 + ["lantern"] * 8
    draw.shuffle(words)
    odd = [None, "", "1234 --- \U0001f600", "x" * 5_000 + " " + "x" * 5_001, "GARDEN,Garden;gaRden"]
    return odd + [" ".join(words[i : i + 30]) for i in range(0, len(words), 30)]


def expected_variants(texts, least_count: int, times: int) -> set[tuple]:
    lowered = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lowered)) if len(w) >= 6)
    words = {w: n for w, n in counts.items() if n >= least_count}

    def apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    near = {w: [x for x in words if apart(w, x)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= times * words[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


@pytest.mark.parametrize("block", [1_500, 16])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, texts, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    found = {tuple(r) for r in spelling.group_variants(docs, least_count=2, times=2).collect()}
    assert found == expected_variants(texts, 2, 2)
    assert sum(form is not None and root != form for _, form, root, *_ in found) > 0


def test_a_slip_is_one_letter():
    assert spelling.slip(b"garden", b"garten") == 3
    assert spelling.slip(b"garden", b"gardden") == 4
    assert spelling.slip(b"garden", b"gardens") == 6
    assert spelling.slip(b"garden", b"garden") is None
    assert spelling.slip(b"garden", b"gadren") is None


def expected_negatives(rows: dict, anchors: list[int]) -> set[tuple]:
    want = set()
    for a in anchors:
        scores = {i: int(rows[i][1] @ rows[a][1]) for i in rows if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if rows[i][0] == rows[a][0]][:5]:
            fits = [i for i in ranked if rows[i][0] != rows[a][0] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            want |= {(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(fits[:5])}
    return want


@pytest.mark.parametrize(("sample", "per_cluster", "per_hand"), [(2_048, 500, 20_000), (9, 3, 40)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, sample, per_cluster, per_hand):
    monkeypatch.setattr(hard_negatives, "SAMPLE", sample)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_CLUSTER", per_cluster)
    monkeypatch.setattr(hard_negatives, "ROWS_PER_HAND", per_hand)
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(6, 8))
    points = (centres[draw.integers(0, 6, 500)] + 0.4 * draw.normal(size=(500, 8))).astype(np.float32)
    points[100:180] = points[100]
    points[40] = 0
    labels = draw.integers(0, 4, 500).tolist()
    labels[7] = 99
    rows = [(i, p.tolist(), label, "x") for i, (p, label) in enumerate(zip(points, labels))]
    rows += [rows[20], (900, None, 1, "x"), (901, [1.0] * 8, None, "x"), (920, [float("nan")] * 8, 1, "x"), (940, [None] * 8, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, score string")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    whole = {i: (label, np.floor(256 * p.astype(float))) for i, (p, label) in enumerate(zip(points, labels))}
    assert {tuple(r) for r in got} == expected_negatives(whole, list(range(0, 500, 20)))
    assert len(got) == len(set(got)) > 100


def test_upper_bounds_hold_for_every_member():
    draw = np.random.default_rng(1)
    members, rows = draw.normal(size=(40, 5)), draw.normal(size=(300, 5)) * 9
    members /= np.linalg.norm(members, axis=1)[:, None]
    centre = hard_negatives.cluster_centres(members, 1)
    spread = np.arccos(members @ centre[0]).max(keepdims=True)
    assert (rows @ members.T <= hard_negatives.upper_bounds(rows, centre, spread)).all()


def test_toxic_texts_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == k] for k in (1, 0))
    assert sum(toxic) >= 0.8 * len(toxic) and sum(clean) <= 0.01 * len(clean)
    assert all(0 <= r.score <= 1 for r in rows)


def test_voters_that_repeat_one_another_count_once():
    draw = np.random.default_rng(5)
    toxic = draw.random(4_000) < 0.3
    good = toxic ^ (draw.random(4_000) < 0.05)
    poor = toxic ^ (draw.random(4_000) < 0.4)
    votes = np.column_stack([good, poor, poor, poor, poor, poor])
    annotated = toxic ^ (draw.random(4_000) < 0.02)
    likely = toxicity.label_posteriors(votes, annotated)
    assert ((likely > 0.5) == toxic).mean() >= 0.975


def test_toxicity_of_odd_texts_and_missing_labels(spark):
    texts = [None, "", "a calm day", "a calm day", "what a pathetic clown", "z" * 100_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, toxic int")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r.score for r in toxicity.score_toxicity(docs, none).collect()} == {0.5}
    made_up = [(i, f"note {i} " + ("pathetic clown" if i % 3 == 0 else "green tea"), i % 3 == 0) for i in range(10, 310)]
    learned = docs.select("doc_id", "text").union(spark.createDataFrame([r[:2] for r in made_up], "doc_id bigint, text string"))
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in made_up] + [(2, None)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(learned, labels).collect()}
    assert scores[0] == scores[1] == scores[5] and scores[2] == scores[3] < 0.5 < scores[4]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    results = [
        spelling.group_variants(docs), hard_negatives.mine_hard_negatives(vectors, F.lit(True)),
        toxicity.score_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int")),
    ]
    assert [df.count() for df in results] == [0, 0, 0]
