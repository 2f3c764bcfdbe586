"""Periodic runs against a search for every period in turn."""

import hashlib
import random
import re
from collections import Counter

from clickcart.llm import word_runs
from tests.llm.conftest import ROWS, SCHEMA


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            # A stretch that a smaller period has found already is not a run of this one.
            if end > start and length >= max(6, 4 * period) and (start, length) not in found:
                found[start, length] = period
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = sorted(plain_runs(words), key=lambda run: (run[0], run[2]))
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return len(words), tuple(runs), " ".join(word for i, word in enumerate(words) if i not in dropped)


def random_texts():
    chance = random.Random(11)
    for _ in range(400):
        words = []
        for _ in range(chance.randint(0, 6)):
            phrase = chance.choices(["a", "b", "Ab", "é"][:chance.randint(1, 4)], k=chance.randint(1, 9))
            words += phrase * chance.randint(1, 7) + phrase[:chance.randint(0, 3)]
        yield " ".join(words)


def test_runs_and_collapsed_texts(spark, documents, nothing):
    texts = {i: text for i, text in enumerate(random_texts(), 100)}
    made = spark.createDataFrame([(i, text, None, None, 0) for i, text in texts.items()], SCHEMA)
    got = Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed)
                  for r in word_runs.collapse_runs(documents.union(made)).collect())
    rows = [row for row in ROWS if row[0] != 9]
    want = Counter((doc_id, *plain(text)) for doc_id, text in [*((row[0], row[1]) for row in rows), *texts.items()])
    want[9, 30000, ((0, 30000, 1),), "long"] += 1
    assert got == want
    assert word_runs.collapse_runs(nothing).count() == 0


def test_digests(spark):
    made = spark.createDataFrame([(1, "x " * 6 + "a b " * 4, None, None, 0), (2, None, None, None, 0)], SCHEMA)
    rows = word_runs.run_digests(word_runs.collapse_runs(made)).orderBy("doc_id").collect()

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert [tuple(row) for row in rows] == [
        (1, 2, 6, 8, 2, 4000, digest("0,6,1\n6,8,2\n"), digest("x a b")),
        (2, 0, None, None, None, None, digest(""), digest(""))]
