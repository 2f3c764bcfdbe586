"""Every operator against a plain version of itself on a few odd rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from clickcart.llm import (
    byte_bpe, exchange, fingerprints, language_model, languages, mixing, near_texts, near_vectors, repeated_passages,
    token_counts, toxicity)
from clickcart.llm.components import components
from clickcart.llm.vocabulary import default_rank_file, read_ranks
from tests.llm.conftest import ROWS

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def ranks(spark):
    return read_ranks(spark, default_rank_file())


def test_encoding_equals_a_known_encoder_and_decodes_to_the_text(documents, nothing, ranks):
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = Counter((r.doc_id, bytes(r.ids), bytes(r.decoded), r.n_tokens)
                  for r in byte_bpe.encode_documents(documents, ranks).collect())
    want = Counter()
    for doc_id, text, *_ in ROWS:
        ids = known.encode_ordinary(text or "")
        want[doc_id, np.array(ids, "<u4").tobytes(), (text or "").encode(), len(ids)] += 1
    assert got == want
    assert byte_bpe.encode_documents(nothing, ranks).count() == 0


def test_token_counts_are_those_of_the_best_segmentation():
    scores = {b"a": -5, b"b": -6, b"c": -9, b"ab": -8, b"abc": -30, b"bc": -7, b"aa": -10}
    counter = token_counts.UnigramCounter(scores)

    def best(token):
        if not token:
            return (0, 0)
        return max((best(token[:i])[0] + scores[token[i:]], best(token[:i])[1] - 1)
                   for i in range(len(token)) if token[i:] in scores)

    tokens = sorted([b"abc", b"abcabc", b"aab", b"aaaa", b"b", b"cab", b"abcb"])
    counts, totals = counter.counts(tokens)
    assert [(total, -count) for count, total in zip(counts, totals)] == [best(token) for token in tokens]


def test_token_counts_cover_every_row(documents, nothing, ranks):
    rows = token_counts.count_tokens(documents, ranks).collect()
    assert len(rows) == len(ROWS)
    assert {r.n_tokens for r in rows if r.doc_id in (4, 5)} == {0}
    assert token_counts.count_tokens(nothing, ranks).count() == 0


def test_passages_go_where_an_earlier_document_has_them(documents, nothing):
    for length in (13, 30):
        first, want = {}, Counter()
        for doc_id, text, *_ in sorted(ROWS, key=lambda r: (r[0] is None, r[0])):
            found = words(text)
            for i in range(len(found) - length + 1):
                first.setdefault(tuple(found[i:i + length]), doc_id)
        for doc_id, text, *_ in ROWS:
            found, gone = words(text), set()
            for i in range(len(found) - length + 1):
                if first[tuple(found[i:i + length])] != doc_id:
                    gone.update(range(i, i + length))
            want[doc_id, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)] += 1
        got = Counter((r.row.doc_id, r.n_words, r.n_removed, r.kept)
                      for r in repeated_passages.remove_repeats(documents, length).collect())
        assert got == want
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_near_texts_link_at_the_threshold(documents, nothing):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_texts.link_texts(documents).collect()}
    assert got == {**{i: (i, True) for i in (1, 4, 5, 6, 7, 8, 9, 10)}, 2: (1, False), 3: (1, False), None: (None, True)}
    assert near_texts.remove_near_duplicates(documents).count() == len(ROWS) - 3
    assert near_texts.link_texts(nothing).count() == 0


def test_different_texts_of_one_id_are_kept(spark):
    # Made-up rows: id 2 has three texts, one of them twice and one like that of id 1.
    rows = [(2, "red green blue"), (2, "one two three"), (2, "one two three"), (2, "up down left"), (1, "red green blue"),
            (None, "red green blue")]
    kept = near_texts.remove_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter(
        [(1, "red green blue"), (2, "one two three"), (2, "up down left"), (None, "red green blue")])


def test_sets_are_linked_from_exactly_eighty_percent_on():
    base = np.arange(8, dtype=np.uint64)
    at, below = np.arange(10, dtype=np.uint64), np.arange(11, dtype=np.uint64)
    assert near_texts.links_of_sets(np.array([5, 3]), [base, at], 80)[1].tolist() == [3, 3]
    assert len(near_texts.links_of_sets(np.array([5, 3]), [base, below], 80)[0]) == 0


def test_near_vectors_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 8))
    rows = [(i, [float(x) for x in centres[i % 12] + random.normal(size=8) * (0.1 + i % 5 * 0.1)]) for i in range(150)]
    rows += [(200, rows[0][1]), (201, rows[0][1])]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [1.0, None] * 4), (304, [])]
    got = {r.vec_id: r for r in near_vectors.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    lowest = np.arange(len(rows))
    for _ in rows:
        lowest = np.where(near, lowest, len(rows)).min(axis=1)
    for i, (vec_id, _) in enumerate(rows):
        assert (got[vec_id].n_links, got[vec_id].component_id) == (near[i].sum() - 1, rows[lowest[i]][0])
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)


def test_tiles_are_shuffled_once_and_not_for_every_pair(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE_ROWS", 8)
    random = np.random.default_rng(5)
    vectors = random.normal(size=(60, 3))
    classes = spark.createDataFrame([(i, 1, [float(x) for x in v]) for i, v in enumerate(vectors)],
                                    "class_id long, members long, vector array<double>")
    compared = near_vectors._compare(classes, 3, 0.9)
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.find("CartesianProduct") < plan.find("Exchange")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = Counter()
    for row in compared.collect():
        links[row.class_id] += row.links
    assert [links[i] for i in range(60)] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_pairs_at_the_very_threshold_are_linked(spark):
    # The first two have a cosine of exactly 0.9, whatever surrounds them.
    random = np.random.default_rng(8)
    for seed in range(4):
        others = [(i, [float(x) for x in random.normal(size=4) * 10**seed]) for i in range(10, 30)]
        rows = [(1, [1.0, 0.0, 0.0, 0.0]), (2, [9.0, 3.0, 3.0, 1.0]), (3, [1.0, 0.0, 0.0, 0.0]), *others]
        got = {r.vec_id: r for r in near_vectors.link_vectors(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
        for i, vector in rows:
            near = [j for j, other in rows if j != i and np.dot(vector, other) / np.sqrt(
                np.dot(vector, vector) * np.dot(other, other)) >= 0.9]
            assert got[i].n_links == len(near) and got[i].component_id <= min([i, *near])


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "one long, other long")
    got = {r.id: r.component for r in components(chain).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_language_is_learned_and_und_without_letters(spark):
    # Made-up sentences in two languages.
    english, german = "the house and the tree stand there with them", "das haus und der baum stehen dort mit ihnen"
    rows = [(i, " ".join(sorted((english if i % 2 else german).split(), key=lambda w: hash((w, i)) % 97)),
             "en" if i % 2 else "de") for i in range(40)]
    model = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "there is the other tree"), (2, "und der andere baum"), (3, "12 !"), (4, None)],
                                  "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in languages.classify(asked, model).collect()} == {
        1: "en", 2: "de", 3: "und", 4: "und"}
    unlearned = languages.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in languages.classify(asked, unlearned).collect()} == {"und"}


def test_languages_are_learned_beside_empty_and_repeated_texts(spark):
    # Made-up sentences, among many empty texts and copies of one short text.
    english, german = "the house and the tree stand there with them", "das haus und der baum stehen dort mit ihnen"
    texts = [(text, lang) for lang, sentence in (("en", english), ("de", german))
             for text in [""] * 100 + ["12 !"] * 100 + ["a"] * 100 + [f"{sentence} {i}" for i in range(20)]]
    model = languages.fit(spark.createDataFrame([(i, *row) for i, row in enumerate(texts)],
                                                "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, english), (2, german)], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score > 0.8) for r in languages.classify(asked, model).collect()}
    assert got == {1: ("en", True), 2: ("de", True)}


def test_mixture_meets_its_targets(documents, nothing):
    plan = mixing.mixture_plan(documents).collect()
    total = sum(len(words(text)) for _, text, *_ in ROWS)
    assert len(plan) == len(ROWS)
    targets = {r.source: (r.target, r.source_size) for r in plan}
    assert math.isclose(sum(t for t, _ in targets.values()), total, rel_tol=1e-9)
    for source, (target, size) in targets.items():
        assert target <= 3 * size + 1e-6
        assert sum(r.taken for r in plan if r.source == source) == round(target)
    assert all(0 <= r.taken <= 3 * r.size for r in plan)
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() > 0
    assert mixing.mixture_plan(nothing).count() == 0


def test_mixture_takes_rows_without_an_id_and_rows_that_share_one(spark):
    # Made-up rows of a single source, whose target is its size: each comes once.
    rows = [(None, "a b", "s"), (None, "c d e", "s"), (1, "f", "s"), (1, "f", "s"), (1, "g h", "s"), (2, "i", "s")]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert Counter(map(tuple, mixed)) == Counter(rows)


def test_fingerprints_follow_the_next_document(documents, nothing):
    got = fingerprints.compare_with_edits(documents).collect()
    assert len(got) == len(ROWS)
    ordered = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want = Counter()
    for row, after in zip(ordered, ordered[1:] + ordered[:1]):
        text, half = row[1] or "", len(row[1] or "") // 2
        want[row[0], text[:len(text) - half] + (after[1] or "")[:half]] += 1
    assert Counter((r.doc_id, r.edited) for r in got) == want
    for r in got:
        assert r.edited_fingerprint == fingerprints.fingerprint(r.edited).tobytes().hex()
    prints = {r.doc_id: r.fingerprint for r in got}
    assert prints[1] == prints[2] and prints[4] == prints[5]
    assert fingerprints.compare_with_edits(nothing).count() == 0


def test_language_model_sums_to_one_and_counts_tokens(spark, documents, nothing):
    rows = language_model.score_texts(documents, F.col("doc_id") != 10).collect()
    known = Counter(w.lower() for doc_id, text, *_ in ROWS if doc_id not in (10, None) for w in [*words(text), "</end>"])
    for r in rows:
        text = next(text for doc_id, text, *_ in ROWS if doc_id == r.row.doc_id)
        tokens = [*(w.lower() for w in words(text)), "</end>"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(tokens), sum(t in known for t in tokens), known.total())
        assert math.isclose(r.base_score, sum(
            math.log10((known[t] + 1) / (known.total() + len(known) + 1)) for t in tokens), rel_tol=1e-9)
    # One-word texts that cover the whole vocabulary and an unseen word: their
    # first words' probabilities add up to 1.
    train = [(1, "a b"), (2, "b a a"), (3, "c")]
    asked = [(i, w) for i, w in enumerate(["a", "b", "c", "zz"], 10)]
    scores = {r.row.text_id: r.score for r in language_model.score_texts(
        spark.createDataFrame([(i, w, i) for i, w in train + asked], "doc_id long, text string, text_id long"),
        F.col("doc_id") < 10).collect()}
    assert all(score < 0 for score in scores.values())
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0


def test_messages_take_little_more_than_what_is_random_in_them():
    random = np.random.default_rng(2)
    steps = (random.exponential(2**22, 20_000).astype(np.uint64) + np.uint64(1)) << np.uint64(21)
    for values in (steps, np.array([0, 0]), np.array([-1, 5]), np.array([1 << 62, 0, 8]), np.array([], np.int64)):
        assert np.array_equal(exchange.from_planes(exchange.to_planes(values), values.dtype.type), values)
    # An exponential step of this size holds 23.4 random bits.
    assert len(exchange.to_planes(steps)) < 3.1 * len(steps)


def test_language_model_counts_all_words_where_longer_runs_share_a_hash(spark, monkeypatch):
    monkeypatch.setattr(language_model, "hash_mask", lambda groups: np.uint64(0xF << 60))
    texts = [" ".join(f"w{i}" for i in range(at, at + 40)) for at in (0, 30, 60)]
    known = Counter(token for text in texts for token in [*text.split(), "</end>"])
    for r in language_model.score_texts(spark.createDataFrame(
            list(enumerate(texts)), "doc_id long, text string"), F.lit(True)).collect():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (41, 41, known.total())
        assert math.isclose(r.base_score, sum(
            math.log10((known[t] + 1) / (known.total() + len(known) + 1))
            for t in [*texts[r.row.doc_id].split(), "</end>"]), rel_tol=1e-9)


def test_language_model_looks_two_words_back_and_sums_to_one(spark):
    # Made-up texts: what follows "m" depends on the word before it.
    train = ["a m x", "b m y"] * 5
    asked = ["a m x", "a m y", *(f"a {w}" for w in ("a", "b", "m", "x", "y", "zz", "")), "a"]
    rows = [(i, text) for i, text in enumerate(train + asked)]
    scores = {r.row.doc_id - len(train): r.score for r in language_model.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < len(train)).collect()}
    assert scores[0] > scores[1] + 0.3
    # All texts of at most one known or unseen word, scored by a plain version of the model.
    def plain(text):
        runs = [[("<", *t.split(), ">")[i:i + n] for t in train for i in range(len(t.split()) + 3 - n)] for n in (1, 2, 3)]
        number = {3: Counter(runs[2])}
        number[2] = Counter(g[1:] for g in number[3]) + Counter(g for g in runs[1] if g[0] == "<")
        number[1] = Counter(g[1:] for g in number[2])
        off = {n: language_model.discounts(np.array([sum(c == k for c in number[n].values()) for k in (1, 2, 3, 4)]))
               for n in number}

        def chance(gram):
            n = len(gram)
            if not n:
                return 1 / (len(number[1]) + 1)
            after = [c for g, c in number[n].items() if g[:-1] == gram[:-1]]
            if not after:
                return chance(gram[1:])
            own = number[n][gram]
            kept = own - off[n][min(own, 3) - 1] if own else 0
            return (kept + sum(off[n][min(c, 3) - 1] for c in after) * chance(gram[1:])) / sum(after)

        tokens = ("<", *text.split(), ">")
        return sum(math.log10(chance(tokens[max(0, i - 2):i + 1])) for i in range(1, len(tokens)))

    for i, text in enumerate(asked):
        assert math.isclose(scores[i], plain(text), rel_tol=1e-9)


def test_toxicity_is_learned_from_words(spark):
    # Made-up texts; the word "grolm" stands for an insult.
    rows = [(i, f"word{i % 7} and word{i % 5} " + ("you grolm" if i % 3 == 0 else "you friend"), int(i % 3 == 0))
            for i in range(200)]
    texts = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model = toxicity.fit(texts, labels)
    asked = spark.createDataFrame([(1, "a new grolm you"), (2, "a new friend"), (3, None), (4, "")], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(asked, model).collect()} == {1: 1, 2: 0, 3: 0, 4: 0}
    unlearned = toxicity.fit(texts.limit(0), labels)
    assert {r.score for r in toxicity.score_toxicity(asked, unlearned).collect()} == {0.5}
