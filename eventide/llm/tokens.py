"""Token ids of texts from a byte-level BPE vocabulary.

Vocabularies are rank files: one line per token with its bytes in base 64 and
its id. The file is read where the job starts and sent to the executors, so
they need no copy of it. Its ids equal those that the ``tokenizers`` library
gives for the same vocabulary; encoding from ranks is several times faster.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

# How byte-level BPE splits a text before merging: words with the space before
# them, and white space, whose runs leave their last space to the next word.
# Only that needs a look-ahead; grouped apart from it, the rest matches faster.
SPLIT = r"""(?: ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# This text is one token, numbered after those of the rank file.
END_OF_TEXT = "<|endoftext|>"


def id_type(vocabulary: int) -> str:
    """The smallest type that holds every id: 16 or 32 bits, unsigned and little-endian."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


class Tokenizer:
    """Encodes texts in tasks; made where the job starts."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        with open(ranks_path, "rb") as file:
            ranks = file.read()
        self.vocabulary = len(ranks.splitlines()) + 1
        self._ranks: Broadcast[bytes] = spark.sparkContext.broadcast(ranks)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids as unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return np.zeros(0, np.uint32)
        return _encoding(self._ranks.value).encode_to_numpy(text, allowed_special="all")
