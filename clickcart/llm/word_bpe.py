"""BPE encoding and decoding of words, by proposing tokens and verifying them.

The longest token that fits is proposed at every place of a word.  A row of
tokens is what merging would give exactly if merging leaves the border between
every two neighbours alone, so all borders of a batch are checked together on
arrays.  Only words with a border that does not hold are merged step by step.
The different words of a batch are encoded once, and texts never leave their
scan task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from clickcart.llm.byte_bpe import encoded_digests
from clickcart.llm.tables import key_type
from clickcart.llm.vocabulary import Splitter, read_text
from clickcart.llm.words import binary_column, by_bytes, take_runs

WORD_FILE = "word_bpe_49k.json"
BATCH_BYTES = 4 << 20
CHUNKS_AT_ONCE = 100
MOST_KNOWN = 300_000

# A symbol is the code point of a byte's printable letter; the last one of a
# word is moved up by WORD_END.  Special tokens are words of one letter of
# their own, from FIRST_SPECIAL on.
FIRST_SPECIAL, WORD_END, SYMBOLS = 512, 1024, 2048
NEVER = np.iinfo(np.int64).max


@dataclass(frozen=True)
class WordModel:
    """A vocabulary as arrays: small, whatever the corpus, so it is broadcast."""

    rules: str  # how texts are normalised and cut into words, as JSON
    specials: dict[str, str]  # special tokens and their letters
    names: np.ndarray  # the text of each token
    order: np.ndarray  # place of the merge that makes a token, -1 for symbols
    left: np.ndarray  # the two tokens that it is made of
    right: np.ndarray
    pairs: np.ndarray  # sorted pairs of tokens that merge, and what they make
    merged: np.ndarray
    steps: np.ndarray  # trie of all tokens: sorted (node, symbol), the node
    nodes: np.ndarray  # that each leads to, and the token that ends in a node
    ends: np.ndarray

    def made_of(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or -1."""
        keys = one * len(self.order) + other
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def border_holds(self, one: np.ndarray, other: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether no merge before ``until`` crosses the border of two tokens.

        Their merges are undone, the latest first.  Whenever the two pieces
        beside the border could have merged before one of them was taken into
        its own token, the border falls.  Of equal merges the left one is first.
        """
        holds = np.ones(len(one), dtype=bool)
        at, one_taken, other_taken = np.arange(len(one)), until, until
        while len(at):
            made = self.made_of(one, other)
            order = np.where(made < 0, NEVER, self.order[made])
            falls = (order < one_taken) & (order <= other_taken)
            holds[at[falls]] = False
            one_order, other_order = self.order[one], self.order[other]
            undo_one = one_order > other_order
            one_taken = np.where(undo_one, one_order, one_taken)
            other_taken = np.where(undo_one, other_taken, other_order)
            one = np.where(undo_one, self.right[one], one)
            other = np.where(undo_one, other, self.left[other])
            on = ~falls & (np.maximum(one_order, other_order) >= 0)
            at, one, other, one_taken, other_taken = (x[on] for x in (at, one, other, one_taken, other_taken))
        return holds

    def longest_tokens(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token that starts at each symbol, and its length."""
        token, length = np.full(len(symbols), -1), np.zeros(len(symbols), dtype=np.int64)
        at, node, depth = np.arange(len(symbols)), np.zeros(len(symbols), dtype=np.int64), 0
        while len(at):
            keys = node * SYMBOLS + symbols[at + depth]
            step = np.minimum(np.searchsorted(self.steps, keys), len(self.steps) - 1)
            on = self.steps[step] == keys
            at, node, depth = at[on], self.nodes[step[on]], depth + 1
            ends = self.ends[node] >= 0
            token[at[ends]], length[at[ends]] = self.ends[node[ends]], depth
            on = at + depth < len(symbols)
            at, node = at[on], node[on]
        return token, length


def load_model(source: str) -> WordModel:
    """Read a BPE vocabulary with word ends in the format of the tokenizers
    library.  Every byte must have a token inside and at the end of a word,
    every other token exactly one merge, and normalisation must leave a space
    between words."""
    parsed = json.loads(source)
    model, added = parsed["model"], parsed["added_tokens"]
    suffix, numbers = model["end_of_word_suffix"], model["vocab"]
    if any(token["normalized"] or token["single_word"] or token["lstrip"] or token["rstrip"] or
           regex.search(r"\s", token["content"]) for token in added):
        raise ValueError("special tokens must be taken as they are and hold no white space")
    size = 1 + max([*numbers.values(), *(token["id"] for token in added)])
    names = np.full(size, "", dtype=object)
    order, left, right = (np.full(size, -1, dtype=np.int64) for _ in range(3))
    symbols: dict[int, tuple[int, ...]] = {}
    for name, number in numbers.items():
        names[number] = name
        letter = name.removesuffix(suffix)
        if len(letter) == 1:
            symbols[number] = (ord(letter) + WORD_END * (letter != name),)
    if len(symbols) < 512:
        raise ValueError("the vocabulary lacks tokens for single bytes")
    for place, pair in enumerate(model["merges"]):
        one, other = pair.split(" ") if isinstance(pair, str) else pair
        a, b, whole = numbers[one], numbers[other], numbers[one + other]
        if whole in symbols:
            raise ValueError(f"two merges make the token {one + other!r}")
        order[whole], left[whole], right[whole] = place, a, b
        symbols[whole] = symbols[a] + symbols[b]
    specials = {}
    for i, token in enumerate(added):
        names[token["id"]] = token["content"]
        specials[token["content"]] = chr(FIRST_SPECIAL + i)
        symbols[token["id"]] = (FIRST_SPECIAL + i + WORD_END,)
    made = np.flatnonzero(order >= 0)
    keys = left[made] * size + right[made]
    sort = np.argsort(keys)
    rules = json.dumps(parsed | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}})
    draft = WordModel(rules, specials, names, order, left, right, keys[sort], made[sort],
                      np.empty(0), np.empty(0), np.empty(0))
    # A token that merging never arrives at must not be proposed.
    reached = np.ones(size, dtype=bool)
    reached[made] = draft.border_holds(left[made], right[made], order[made])
    for token in made[np.argsort(order[made])].tolist():
        reached[token] &= reached[left[token]] and reached[right[token]]
    steps: dict[int, int] = {}
    ends = {}
    for token, row in symbols.items():
        if reached[token]:
            node = 0
            for symbol in row:
                node = steps.setdefault(node * SYMBOLS + symbol, len(steps) + 1)
            ends[node] = token
    keys, nodes = np.array(list(steps.keys())), np.array(list(steps.values()))
    sort = np.argsort(keys)
    tokens = np.full(len(steps) + 1, -1)
    tokens[list(ends.keys())] = list(ends.values())
    return WordModel(rules, specials, names, order, left, right, draft.pairs, draft.merged,
                     keys[sort], nodes[sort], tokens)


class Encoder:
    """Cuts texts into words and encodes each different word once."""

    def __init__(self, model: WordModel):
        self._model = model
        library = tokenizers.Tokenizer.from_str(model.rules)
        self._normalise = library.normalizer.normalize_str if library.normalizer else str
        self._cut = library.pre_tokenizer.pre_tokenize_str
        # No word crosses white space, so texts are cut there before anything else.
        self._split = Splitter(r"\S+")
        longest_first = sorted(map(regex.escape, model.specials), key=len, reverse=True)
        self._find_specials = regex.compile(f"({'|'.join(longest_first) or '(?!)'})").split
        # What earlier batches have encoded, up to a bound.
        self._forget()

    def words(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of texts without white space, in the letters of the
        vocabulary, and the number of the text that each is from."""
        words, owners = [], []
        for at in range(0, len(chunks), CHUNKS_AT_ONCE):
            for i, part in enumerate(self._find_specials(" ".join(chunks[at:at + CHUNKS_AT_ONCE]))):
                if i % 2:
                    words.append(self._model.specials[part])
                    owners.append([at])
                    continue
                text = self._normalise(part)
                cut = self._cut(text)
                words += [word for word, _ in cut]
                spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 0x20)
                owners.append(at + np.searchsorted(spaces, [place[0] for _, place in cut]))
                at += len(spaces)
        return words, np.concatenate(owners).astype(np.int64) if owners else np.empty(0, np.int64)

    def merged(self, tokens: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the tokens of many words exactly, all words at once.

        In each round every word makes its first possible merge, wherever in
        the word it applies.  ``owner`` is the number of each token's word, in
        ascending order.
        """
        done = []
        while len(tokens):
            made = np.append(self._model.made_of(tokens[:-1], tokens[1:]), -1)
            made[:-1][owner[1:] != owner[:-1]] = -1
            order = np.where(made < 0, NEVER, self._model.order[made])
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            first = np.repeat(np.minimum.reduceat(order, starts), np.diff(starts, append=len(owner)))
            done.append((tokens[first == NEVER], owner[first == NEVER]))
            now = np.flatnonzero((order == first) & (made >= 0))
            # Equal merges can overlap, as in "aaa"; from the left, every other one applies.
            run = np.flatnonzero(np.diff(now, prepend=-2) > 1)
            within = np.arange(len(now)) - np.repeat(run, np.diff(run, append=len(now)))
            now = now[within % 2 == 0]
            tokens[now] = made[now]
            left = first != NEVER
            left[now + 1] = False
            tokens, owner = tokens[left], owner[left]
        tokens, owner = (np.concatenate(column) for column in zip(*done)) if done else (tokens, owner)
        sort = np.argsort(owner, kind="stable")
        return tokens[sort], owner[sort]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and each word's offsets."""
        offsets = np.cumsum([0, *map(len, words)])
        symbols = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols[offsets[1:] - 1] += WORD_END
        token, length = self._model.longest_tokens(symbols)
        starts, at, steps = [], 0, length.tolist()
        while at < len(steps):
            starts.append(at)
            at += steps[at]
        ids, owner = token[starts], np.searchsorted(offsets, starts, side="right") - 1
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        holds = self._model.border_holds(ids[inner], ids[inner + 1], np.full(len(inner), NEVER))
        failed = np.zeros(len(words), dtype=bool)
        failed[owner[inner[~holds]]] = True
        of_word = np.repeat(np.arange(len(words)), np.diff(offsets))
        redo = failed[of_word]
        single = self._model.ends[self._model.nodes[np.searchsorted(self._model.steps, symbols[redo])]]
        exact, exact_owner = self.merged(single, of_word[redo])
        holds = ~failed[owner]
        ids, owner = np.concatenate([ids[holds], exact]), np.concatenate([owner[holds], exact_owner])
        sort = np.argsort(owner, kind="stable")
        return ids[sort], np.searchsorted(owner[sort], np.arange(len(words) + 1))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and each text's offsets."""
        chunks, numbers, text_offsets = self._split(texts)
        if len(self._known) > MOST_KNOWN:
            self._forget()
        new = [chunk for chunk in chunks if chunk not in self._known]
        if new:
            words, owners = self.words(new)
            coded = pa.array(words, pa.string()).dictionary_encode()
            ids, ends = take_runs(*self.encode_words(coded.dictionary.to_pylist()), coded.indices.to_numpy())
            ends = ends[np.searchsorted(owners, np.arange(1, len(new) + 1))]
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            self._ends = np.concatenate([self._ends, self._ends[-1] + ends])
            self._ids = np.concatenate([self._ids, ids])
        places = np.fromiter(map(self._known.__getitem__, chunks), np.int64, len(chunks))
        ids, ends = take_runs(self._ids, self._ends, places[numbers])
        return ids, ends[text_offsets]

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._ends = np.empty(0, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self._model.names[ids])


def encode_documents(documents: DataFrame, model: WordModel) -> DataFrame:
    """Ids of every text: doc_id, n_tokens, ids (little-endian unsigned 32-bit
    integers, one after the other) and decoded (the tokens' texts, joined by
    single spaces).

    Special tokens are recognised where they stand in a text, and none are
    added.  A null text counts as empty and has no ids.  Repeated rows are
    encoded each on its own; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            ids, offsets = encoder.encode(batch.column("text").to_pylist())
            decoded = [encoder.decode(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), binary_column(ids.astype("<u4"), offsets),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {key_type(documents, 'doc_id')}, n_tokens long, ids binary, decoded string")


def document_word_encodings(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)
    model = load_model(read_text(spark, path))
    return encoded_digests(encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), model))
