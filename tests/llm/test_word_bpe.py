"""Word BPE against the library whose vocabulary format it reads."""

import json
import os
import random
from collections import Counter

import numpy as np
import pytest
import tokenizers

from clickcart.llm import word_bpe
from tests.llm.conftest import ROWS


@pytest.fixture(scope="module")
def source():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.WORD_FILE), encoding="utf-8") as file:
        return file.read()


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False), len(ids)


def test_ids_and_decoded_texts_are_the_librarys(documents, nothing, source):
    library, model = tokenizers.Tokenizer.from_str(source), word_bpe.load_model(source)
    got = Counter((r.doc_id, bytes(r.ids), r.decoded, r.n_tokens)
                  for r in word_bpe.encode_documents(documents, model).collect())
    assert got == Counter((row[0], *expected(library, row[1])) for row in ROWS)
    assert word_bpe.encode_documents(nothing, model).count() == 0


def test_odd_words_special_tokens_and_forgotten_chunks(source, monkeypatch):
    monkeypatch.setattr(word_bpe, "MOST_KNOWN", 50)
    library, encoder = tokenizers.Tokenizer.from_str(source), word_bpe.Encoder(word_bpe.load_model(source))
    letters = random.Random(5)
    texts = ["", "<|endoftext|>", "a<|startoftext|>b <|endoftext|><|endoftext|>\n end", "aaaaaaa" * 300, "\x00 \x85x　y",
             "ΑΣ İstanbul é ́ '''s don't 12345 ½", *(
                 " ".join("".join(letters.choices("aehinrst'é,1", k=letters.randint(1, 14))) for _ in range(40))
                 for _ in range(60))]
    for at in range(0, len(texts), 7):
        ids, offsets = encoder.encode(texts[at:at + 7])
        for text, a, b in zip(texts[at:at + 7], offsets, offsets[1:]):
            assert (ids[a:b].astype("<u4").tobytes(), encoder.decode(ids[a:b]), b - a) == expected(library, text)


def test_vocabularies_that_cannot_be_verified_are_refused(source):
    parsed = json.loads(source)
    parsed["added_tokens"][0]["content"] = "two words"
    with pytest.raises(ValueError, match="white space"):
        word_bpe.load_model(json.dumps(parsed))
    parsed["added_tokens"] = []
    parsed["model"] |= {"vocab": {"a": 0}, "merges": []}
    with pytest.raises(ValueError, match="single bytes"):
        word_bpe.load_model(json.dumps(parsed))
