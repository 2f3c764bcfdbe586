"""The queries over a folder of documents, row by row against plain versions."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from clickcart.llm import fingerprints, mixing, near_texts, token_counts
from clickcart.llm.vocabulary import default_rank_file, read_ranks
from tests.llm.conftest import ROWS, SCHEMA


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def near_families(seed=5):
    """Made up for the test: families of texts that drift apart step by step,
    near copies of one text, and texts of their own."""
    random, texts = np.random.default_rng(seed), []
    for family, steps, keeps_base in ((1, 60, False), (2, 90, True), (3, 25, False)):
        base = [f"f{family}w{n}" for n in range(60)]
        text = list(base)
        for step in range(steps):
            text = list(base if keeps_base else text)
            for at in random.integers(0, 60, 2 + step % 3):
                text[at] = f"new{random.integers(10**6)}"
            texts.append(" ".join(text))
    texts += [f"single {n}" for n in range(10)] + texts[:5] + ["", None, "Alone", "ALONE"]
    order = random.permutation(len(texts))
    return [(int(doc_id) * 3, texts[at]) for doc_id, at in enumerate(order)]


def plain_near_duplicates(rows):
    sets = {}
    for doc_id, text in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in words(text)]
        sets[doc_id] = set(zip(found, found[1:])) if len(found) > 1 else {tuple(found)} - {()}
    root = {doc_id: doc_id for doc_id in sets}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    ids = sorted(sets)
    for place, one in enumerate(ids):
        for other in ids[place + 1:]:
            if sets[one] and 100 * len(sets[one] & sets[other]) >= 80 * len(sets[one] | sets[other]):
                a, b = find(one), find(other)
                root[max(a, b)] = min(a, b)
    return {(doc_id, len(sets[doc_id]), find(doc_id), find(doc_id) == doc_id) for doc_id in ids}


@pytest.mark.parametrize("block_rows", [1024, 12])
def test_near_duplicates_equal_comparing_all_pairs(spark, tmp_path, monkeypatch, block_rows):
    monkeypatch.setattr(near_texts, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(near_texts, "SHARED_ROWS", 3)
    rows = near_families()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {tuple(r) for r in near_texts.document_near_duplicates(spark, str(tmp_path)).collect()}
    assert got == plain_near_duplicates(rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("documents")
    rows = [row for row in dict.fromkeys(ROWS) if row[0] is not None]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path), rows


def test_token_counts_equal_a_plain_search(spark, folder):
    ranks = read_ranks(spark, default_rank_file())
    scores = token_counts.piece_scores(ranks)
    longest = max(map(len, scores))
    split = token_counts.Splitter()

    def best(token):
        found = [(0, 0)]
        for end in range(1, len(token) + 1):
            found.append(max((found[at][0] + scores[token[at:end]], found[at][1] - 1)
                             for at in range(max(0, end - longest), end) if token[at:end] in scores))
        return found[-1]

    want = {}
    for doc_id, text, *_ in folder[1]:
        tokens, numbers, _ = split([text])
        found = [best(token.encode()) for token in tokens]
        want[doc_id] = (len(numbers), -sum(found[i][1] for i in numbers), sum(found[i][0] for i in numbers) / token_counts.UNITS)
    got = {r.doc_id: (r.n_pretokens, r.n_tokens, r.log_probability)
           for r in token_counts.document_token_counts(spark, folder[0]).collect()}
    assert got == want


def test_mixture_meets_targets_that_sources_can_deliver(spark, folder):
    size = {doc_id: len(words(text)) for doc_id, text, *_ in folder[1]}
    source = {doc_id: name for doc_id, _, _, name, _ in folder[1]}
    totals = defaultdict(int)
    for doc_id, name in source.items():
        totals[name] += size[doc_id]
    weights = {name: 1 + place % 3 for place, name in enumerate(sorted(totals, key=lambda n: (n is None, n or "")))}
    targets, left, full = {}, float(sum(totals.values())), set()
    while True:
        share = {name: left * weights[name] / sum(weights[n] for n in totals if n not in full) for name in totals if name not in full}
        above = {name for name in share if share[name] > 3 * totals[name]}
        if not above:
            break
        for name in above:
            targets[name] = 3.0 * totals[name]
            left -= targets[name]
        full |= above
    targets |= share
    rows = mixing.document_mixture(spark, folder[0]).collect()
    taken = defaultdict(int)
    for r in rows:
        assert (r.size, r.source_size) == (size[r.doc_id], totals[source[r.doc_id]]) and r.taken <= 3 * r.size
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert len(rows) == len(size) and all(abs(taken[name] - targets[name]) <= 1 for name in totals)
    assert rows == mixing.document_mixture(spark, folder[0]).collect()


def phrases(symbols):
    """The phrases of a row of symbols, one symbol at a time."""
    known, phrase = set(), ()
    for symbol in symbols:
        phrase += (symbol,)
        if phrase not in known:
            known.add(phrase)
            phrase = ()
    return known


def test_fingerprints_of_texts_and_of_their_edits(spark, folder):
    texts = {doc_id: text or "" for doc_id, text, *_ in sorted(folder[1])}
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, folder[0]).collect()}
    assert set(got) == set(texts)
    ids = list(texts)
    for doc_id, following in zip(ids, ids[1:] + ids[:1]):
        text, half, row = texts[doc_id], len(texts[doc_id]) // 2, got[doc_id]
        edited = text[:len(text) - half] + texts[following][:half]
        own, changed, other = (fingerprints.fingerprint(t) for t in (text, edited, texts[following]))
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (own.tobytes().hex(), changed.tobytes().hex())
        assert (row.near_edited, row.near_next) == ((own == changed).mean(), (own == other).mean())
    assert got[1].fingerprint == got[2].fingerprint


def test_likeness_estimates_the_share_of_common_phrases():
    random = np.random.default_rng(3)
    base = [f"w{n}" for n in random.integers(0, 300, 4000)]
    for kept in (3900, 3000, 1500):
        one, other = (" ".join(t) for t in (base, base[:kept] + [f"v{n}" for n in random.integers(0, 300, 4000 - kept)]))
        a, b = (phrases(fingerprints.symbols(t.encode()).tolist()) for t in (one, other))
        estimate = fingerprints.likeness(fingerprints.fingerprint(one), fingerprints.fingerprint(other))
        assert estimate == pytest.approx(len(a & b) / len(a | b), abs=0.2)
