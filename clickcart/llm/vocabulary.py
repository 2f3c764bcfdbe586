"""Byte-level vocabularies: reading rank files and splitting texts into pre-tokens."""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession

# How texts are cut before any token is formed; no token crosses a cut.  Runs
# are possessive, as nothing follows them that could ask for characters back.
SPLIT_PATTERN = r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"

RANK_FILE = "byte_bpe_50k.tiktoken"


def default_rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_text(spark: SparkSession, path: str) -> str:
    """A vocabulary file as one string."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first().value
    with open(path, encoding="utf-8") as file:
        return file.read()


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and rank a
    line.  The file is a vocabulary, a few megabytes whatever the corpus."""
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Splitter:
    """Cuts texts into pre-tokens and numbers the different ones."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._find = regex.compile(pattern).findall

    def __call__(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The different pre-tokens, the number of each pre-token in order,
        and the offsets of each text's pre-tokens."""
        found = [self._find(text) if text else [] for text in texts]
        offsets = np.cumsum([0, *map(len, found)])
        encoded = pa.array([token for part in found for token in part], pa.large_string()).dictionary_encode()
        return encoded.dictionary.to_pylist(), encoded.indices.to_numpy(zero_copy_only=False), offsets
