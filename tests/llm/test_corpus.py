"""The training-data operators against brute force on small rows. All texts are made up."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signup_analytics.llm import mixing, near_duplicates, packing, quality_model, quality_rules
from signup_analytics.llm import queries, secret_scan, sharding, token_counts, top_k, warc
from signup_analytics.llm.tokenizing import WordTokenizer
from signup_analytics.operators.components import connected_components

SPACE = "\x20\x09-\x0D"
WORDS = "the of and river stone light walks under quiet old bridge while rain falls on small houses".split()


def prose(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) * (draw.random() < 0.3) for _ in range(words))


def odd_texts() -> list[str | None]:
    draw = random.Random(5)
    base = prose(draw, 150).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 150, 10)]
    return [
        None, "", "   \n\t ", "one", "one", "two words", " ".join(base), *near, " ".join(base).upper(),
        "same line here\n" * 30, "é ü ß   x\x1cy \U0001f600 " * 9, "### *** ||| " * 40, prose(draw, 9_000),
        *[prose(draw, draw.randrange(5, 400)) for _ in range(40)],
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with null sources and a column whose name operators use themselves."""
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}", "x") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string").repartition(3)


def _shingles(text: str | None, width: int) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(f"[^{SPACE}]+", lowered)
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (3, 85)])
def test_near_duplicates_equal_all_pairs(docs, width, percent):
    sets = {i: _shingles(t, width) for i, t in enumerate(odd_texts())}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    rows = near_duplicates.near_duplicates(docs, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }


def test_the_estimate_lets_links_at_the_least_similarity_through(spark):
    draw = np.random.default_rng(3)
    size = (20_000, near_duplicates.PERMUTATIONS)
    one, other = draw.integers(0, 4, size), draw.integers(0, 4, size)
    other = np.where(draw.random(size) < 0.8, one, other)

    def packed(minima: np.ndarray) -> list[bytes]:
        bits = np.stack([minima >> 1, minima & 1], axis=2).reshape(len(minima), -1)
        return [row.tobytes() for row in np.packbits(bits.astype(np.uint8), axis=1)]

    rows = [(i, -i, a, b) for i, (a, b) in enumerate(zip(packed(one), packed(other)))]
    pairs = spark.createDataFrame(rows, "id bigint, other bigint, bits binary, other_bits binary")
    assert near_duplicates.similar_bits(pairs, 0.8 - near_duplicates.MARGIN).count() == len(rows)


def test_shards_have_equal_counts_and_mixtures(docs):
    placed = sharding.assign_shards(docs, 4).join(docs.select("doc_id", "source"), "doc_id").collect()
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(4)}
    assert len(placed) == len(odd_texts())
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source in ("s0", "s1", "s2", None):
        counts = [sum(r.source == source and r.shard == s for r in placed) for s in range(4)]
        assert max(counts) - min(counts) <= 2


def test_a_mix_meets_its_targets(docs):
    mix = mixing.mix_sources(docs, [5, 2, 1], share=1.5).join(docs.select("doc_id", "source"), "doc_id").collect()
    total = sum(len(re.findall(f"[^{SPACE}]+", t or "")) for t in odd_texts())
    assert sum(r["size"] for r in mix) == total
    assert sum({r.source: r.target for r in mix}.values()) == pytest.approx(1.5 * total)
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        taken = sum(r["size"] * r.copies for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own) / 2
        assert max(r.copies for r in own) <= 2 and own[0].target <= 2 * own[0].source_size + 1e-6
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1
    copied = mixing.take_copies(docs, mixing.mix_sources(docs, [5, 2, 1], share=1.5))
    assert copied.columns == docs.columns and copied.count() == sum(r.copies for r in mix)


def test_base_counts_of_the_quality_rules(spark, docs):
    rules = quality_rules.apply_quality_rules(docs, spark.createDataFrame([(30,), (31,)], "doc_id bigint"))
    rows = {r.doc_id: r for r in rules.collect()}
    for i, text in enumerate(odd_texts()):
        words = re.findall(f"[^{SPACE}]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(f"[^{SPACE}]", line)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen: dict = {}
        for k, window in enumerate(windows):
            seen.setdefault(window, []).append(k)
        repeated = {k + j for places in seen.values() if len(places) > 1 for k in places for j in range(8)}
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w),
            len(lines) - len(set(lines)), len(repeated),
        )
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_all_good_labels_are_trusted(spark):
    labels = spark.range(30_000).selectExpr("id as doc_id", "cast(id % 6 > 0 as int) as quality")
    assert quality_rules.trusted_ids(labels).count() == 25_000


def test_the_classifier_tells_held_out_documents_apart(spark, data_root):
    rows = queries.quality_scores(spark, f"{data_root}/sf0.01").join(
        spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id"
    )
    held = rows.where("held_out and quality is not null").collect()
    assert sum(r.predicted == r.quality for r in held) / len(held) >= 0.95
    assert all(0 <= r.score <= 1 for r in held)


def test_equal_texts_score_alike_and_labels_may_be_missing(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in quality_model.score_documents(docs, none).collect()} == {0.5}
    some = spark.createDataFrame([(i, i % 2) for i in range(7, 50)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality_model.score_documents(docs, some).collect()}
    assert scores[3] == scores[4] and scores[0] == scores[1] == scores[2]


def test_secrets_are_found_by_place_and_redacted(spark):
    # Made-up credentials.
    key, code = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2
    texts = [f'é my Password = "{code}" and {key}.', "token: ab; token: abcdef", None, "a secret garden"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = secret_scan.find_secrets(rows)
    spans = {r.doc_id: r.s for r in found.select("doc_id", secret_scan.spans_text(F.col("secrets")).alias("s")).collect()}
    start = texts[0].index(code)
    at = texts[0].index(key)
    assert spans == {0: f"assign:5:{start + 32},hex:{start}:{start + 32},access:{at}:{at + 22}", 1: "assign:11:24", 2: "", 3: ""}
    clean = {r.doc_id: r.text for r in secret_scan.redact(rows, found).collect()}
    assert clean == {0: 'é my [secret]" and [secret].', 1: "token: ab; [secret]", 2: None, 3: "a secret garden"}


def test_random_values_behind_a_name_are_found(spark):
    # Made-up credentials.
    draw = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    texts, places = [prose(draw, 60) for _ in range(600)], {}
    for i in range(60):
        name, symbols = [("AWS_SECRET_ACCESS_KEY", letters + "0123456789+/"), ("GITHUB_PAT", letters)][i % 2]
        start = len(texts[i]) + len(name) + 2
        texts[i] += f" {name}={''.join(draw.choices(symbols, k=40))} {prose(draw, 5)}"
        places[i] = f"random:{start}:{start + 40}"
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    spans = {r.doc_id: r.s for r in found.select("doc_id", secret_scan.spans_text(F.col("secrets")).alias("s")).collect()}
    for kind in (0, 1):
        assert sum(spans[i] == places[i] for i in range(kind, 60, 2)) >= 24
    assert not any(spans[i] for i in range(60, 600))


def test_random_keys_are_found_behind_a_long_numeric_beginning(spark):
    # Made-up credentials.
    draw = random.Random(9)
    numbers = " ".join(str(draw.randrange(10_000)) for _ in range(300))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = [f"{numbers} {prose(draw, 60)}" for _ in range(400)]
    texts[:60] = [f"{text} {''.join(draw.choices(letters, k=40))}" for text in texts[:60]]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    counts = {r.doc_id: r.n for r in found.select("doc_id", F.size("secrets").alias("n")).collect()}
    assert sum(counts[i] for i in range(60)) >= 48
    assert not any(counts[i] for i in range(60, 400))


def test_classes_with_few_decoys_are_judged_by_all():
    decoys = {(2, 0, True): 1000}
    assert secret_scan.least_levels({**decoys, (4, 10, False): 50}, 0.05)[4] == 1


def test_random_strings_are_reported_only_where_decoys_fail():
    draw = random.Random(1)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(draw.choices(alphabet, k=40)) for _ in range(200)]
    passed = sum(secret_scan.randomness(k) >= 0.05 for k in keys)
    assert passed >= 180
    assert secret_scan.randomness("abababababababababababababababababababab") < 0.001
    decoys = {(4, 0, True): 1000}
    assert secret_scan.least_levels({**decoys, (4, 10, False): 50}, 0.05)[4] == 1
    assert secret_scan.least_levels({(4, 10, True): 10, (4, 10, False): 5}, 0.05)[4] == secret_scan.LEVELS


def test_packed_pieces_are_the_tokenizers_and_fill_sequences(docs):
    path = queries.packing_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=256, keep_ids=True).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for i, text in enumerate(odd_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for number, start in enumerate(range(0, len(ids), 256)):
            r, part = pieces.pop((i, number)), np.array(ids[start : start + 256], dtype="<u4").tobytes()
            assert (r.start, r.length, r.ids_crc32, r.ids) == (start, len(part) // 4, zlib.crc32(part), part)
    assert not pieces
    used: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    # The fullest combinations leave no two sequences that would fit into one.
    assert max(used.values()) <= 256 and sum(sorted(used.values())[:2]) > 256


def test_every_letter_before_a_mark_gets_the_tokenizers_ids():
    with open(queries.packing_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    letters = [chr(c) for c in range(0x3000) if chr(c).isalpha()]
    texts = ["BELEDİYESİ, ANKARA", *[" ".join(f"x{letter}{mark}" for mark in ".,;:!?") for letter in letters]]
    want = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert WordTokenizer(definition).encode(texts) == [np.array(e.ids, dtype="<u4").tobytes() for e in want]


def test_a_full_word_table_keeps_the_words_it_learned_first(monkeypatch):
    with open(queries.packing_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, learned = WordTokenizer(definition, most_words=40), []
    encode_words = tokenizer._encode_words
    monkeypatch.setattr(tokenizer, "_encode_words", lambda words: learned.extend(words) or encode_words(words))
    for start in range(0, 200, 20):
        texts = ["common words###", " ".join(f"rare{n}" for n in range(start, start + 20))]
        want = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
        assert tokenizer.encode(texts) == [np.array(e.ids, dtype="<u4").tobytes() for e in want]
    assert [learned.count(word) for word in ("common", "words", "###", "words###")] == [1, 1, 1, 0]


def test_the_fullest_combination_is_found():
    draw = random.Random(3)
    for _ in range(60):
        counts = {draw.randrange(1, 40): draw.randrange(1, 4) for _ in range(5)}
        room = draw.randrange(1, 90)
        options = itertools.product(*[[(n, k) for k in range(c + 1)] for n, c in counts.items()])
        best = max(s for s in (sum(n * k for n, k in o) for o in options) if s <= room)
        chosen = packing.fullest(counts, room)
        assert sum(n * k for n, k in chosen.items()) == best
        assert all(k <= counts[n] for n, k in chosen.items())


def test_section_tokens_add_up_under_every_rule(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, encoding="ascii") as file:
        encoding, _ = token_counts._encoding(file.read())
    whole = {i: len(encoding.encode_ordinary(t or "")) for i, t in enumerate(odd_texts())}
    for rule in token_counts.RULES:
        counted = token_counts.count_section_tokens(docs, ranks, rule=rule).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"))
        assert {r.doc_id: round(r.n, 6) for r in counted.collect()} == whole
    sizes, sections = np.array([2, 3, 4]), np.array([[0, 3], [3, 9]])
    assert [token_counts.attribute(sizes, sections, r).tolist() for r in ("most", "first")] == [[1, 2], [2, 1]]
    assert token_counts.attribute(sizes, sections, "share") == pytest.approx([1 + 1 / 3, 1 + 2 / 3])


def test_long_blank_runs_are_counted_like_short_ones(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "a"), (2, None)], "doc_id bigint, text string")
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_section_tokens(docs, path).collect()}
    assert counted[1] > 0 and counted[2] == 0
    assert token_counts.count_section_tokens(docs.limit(0), path).count() == 0
    with open(path, encoding="ascii") as file:
        encoding, _ = token_counts._encoding(file.read())
    monkeypatch.setattr(token_counts, "LONG_BLANK", re.compile(token_counts.LONG_BLANK.pattern.replace("50000", "3")))
    for text in ("a   b", "a \t\n  b\n\n\n", " \n\n\n x   .", "    ", "\t\t\t\tq \x85\xa0\u3000\u3000z", "no blank"):
        assert token_counts.encode_whole(encoding, text) == encoding.encode_ordinary(text)


def test_likeness_keeps_texts_like_trusted_ones(spark):
    draw = random.Random(12)
    good = [prose(draw, 80) for _ in range(150)]
    junk = [" ".join(f"{draw.choice(WORDS)}{draw.choice(['###', '&&&', '%%%'])}" for _ in range(80)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id bigint, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 150, 2)], "doc_id bigint")
    kept = {r.doc_id for r in quality_rules.apply_quality_rules(docs, trusted).where("kept").collect()}
    # With so few trusted texts, some of their kind that are not trusted fall just short.
    assert set(range(0, 150, 2)) <= kept <= set(range(150))
    buckets = 1 << 15
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, trusted, buckets=buckets).collect()}

    def grams(text: str) -> list[tuple]:
        words = text.split()
        return [*[(w,) for w in words], *[tuple(words[i : i + 2]) for i in range(len(words))]]

    everything, liked = Counter(), Counter()
    for i, text in enumerate(good + junk):
        everything.update(grams(text))
        liked.update(grams(text) if i < 150 and i % 2 == 0 else [])
    n_all, n_good = sum(everything.values()) + buckets, sum(liked.values()) + buckets
    # Without hashing; a few n-grams that share a bucket shift a mean only a little.
    for i, text in enumerate(good + junk):
        ratios = [np.log((liked[g] + 1) / n_good) - np.log((everything[g] + 1) / n_all) for g in grams(text)]
        assert rows[i].likeness == pytest.approx(np.mean(ratios), abs=0.15)


def test_queries_of_a_full_cell_are_spread_over_groups():
    assert top_k.query_groups({0: 10, 1: 5000, 2: 10}, [2, 1, 0], 1000) == [(5, 1), (0, 6), (0, 1)]


@pytest.mark.parametrize(("group", "block"), [(2_000, 40_000), (1, 90)])
def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch, group, block):
    monkeypatch.setattr(top_k, "QUERIES_PER_GROUP", group)
    monkeypatch.setattr(top_k, "ROWS_PER_BLOCK", block)
    draw = np.random.default_rng(4)
    points = draw.normal(size=(400, 8)).round(2)
    points[50:250] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(1000, None), (1001, [float("nan")] * 8), (1002, [None] * 8), (1003, [float("inf")] * 8), (1100, [1.0] * 3)]
    got = top_k.top_k_join(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 100 == 0)
    whole = np.floor(1024 * points.astype(np.float32).astype(float))
    want = set()
    for q in range(0, 400, 100):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:10]
        want |= {(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want


def test_archives_give_back_every_page_and_filters_reach_them(spark, scratch):
    html = ["a" * 120, None, "short", "a" * 120, "é\r\n\r\n" * 40, "short", "a" * 120]
    urls = ["http://x.example/\r\nWARC-Type: fake", None, "u", "u", "u", "u", "u"]
    pages = spark.createDataFrame([(i + 1, u, h) for i, (u, h) in enumerate(zip(urls, html))], "page_id bigint, url string, html string")
    warc.write_archives(warc.page_records(pages), scratch)
    rows = {r.record_id: r for r in warc.read_archives(spark, scratch).collect()}
    assert len(rows) == 7
    for i, text in enumerate(html):
        r, payload = rows[f"urn:page:{i + 1}"], (text or "").encode()
        again = i in (3, 6)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:1") if again else ("response", None))
        assert r.payload == (None if again else payload)
    assert warc.read_archives(spark, scratch, payloads=False, record_type="revisit").count() == 2
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        chosen = warc.read_archives(spark, scratch).where("record_type = 'revisit'")
        assert sorted(r.record_id for r in chosen.collect()) == ["urn:page:4", "urn:page:7"]
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")


def test_pages_without_an_id_are_archived_too(spark):
    pages = spark.createDataFrame(
        [(None, "u", "b" * 100), (None, None, "a" * 100), (3, "u", "a" * 100)], "page_id bigint, url string, html string"
    )
    read = warc.archive_and_reread(pages).select(
        warc.page_id(F.col("record_id")), "record_type", warc.page_id(F.col("refers_to"))
    )
    assert sorted(map(tuple, read.collect()), key=str) == [
        (3, "response", None), (None, "response", None), (None, "revisit", 3)
    ]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    results = [
        near_duplicates.near_duplicates(docs), sharding.assign_shards(docs, 4), mixing.mix_sources(docs, [1]),
        quality_rules.apply_quality_rules(docs, labels), quality_model.score_documents(docs, labels),
        secret_scan.find_secrets(docs), packing.pack_documents(docs, queries.packing_tokenizer()),
        top_k.top_k_join(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True)),
        warc.archive_and_reread(spark.createDataFrame([], "page_id bigint, url string, html string")),
    ]
    assert [df.count() for df in results] == [0] * len(results)


@pytest.mark.parametrize("most", [5, 1000])
def test_links_of_a_task_become_stars(spark, monkeypatch, most):
    monkeypatch.setattr(near_duplicates, "MOST_NODES", most)
    links = [(f"n{i:02}", f"n{i + 1:02}") for i in range(40)] + [("z", "y")]
    stars = near_duplicates.as_stars(spark.createDataFrame(links, "id string, other string").coalesce(1))
    found = {r.node: r.component for r in connected_components(stars).collect()}
    assert found == {**{f"n{i:02}": "n00" for i in range(1, 41)}, "z": "y"}
    if most == 1000:
        assert stars.where("other not in ('n00', 'y')").isEmpty()
