"""Byte-level BPE token ids from a file of merge ranks.

``tiktoken`` encodes several times as fast as ``tokenizers`` and gives the same ids, but it fails
on very long white space. ``tokenizers`` itself encodes those texts.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

RANKS_FILE = "byte_bpe_50k.tiktoken"
WHOLE_FILE = "byte_bpe_50k.json"
# Control strings of the vocabulary and their ids; the file of ranks has none.
CONTROL = {"<|endoftext|>": 50256}

# How a text is split before merging. Both patterns split alike unless two white-space
# characters follow each other; the first needs no look-ahead and is faster.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_SINGLE_SPACES = _PIECES + r"|\s+"
_ANY_SPACES = _PIECES + r"|\s+(?!\S)|\s+"
_SPACE_RUN = re.compile(r"\s\s+")
# White space from this length on is left to ``tokenizers``.
LONG_RUN = 100_000


class Encoder:
    """Encodes whole texts to the ids that ``tokenizers`` gives for them."""

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        same = {"mergeable_ranks": ranks, "special_tokens": CONTROL}
        self._fast = tiktoken.Encoding("single-spaces", pat_str=_SINGLE_SPACES, **same)
        self._full = tiktoken.Encoding("any-spaces", pat_str=_ANY_SPACES, **same)
        self._folder = folder
        self.tokens = {rank: token for token, rank in ranks.items()} | {i: s.encode() for s, i in CONTROL.items()}
        self.token_bytes = np.zeros(max(self.tokens) + 1, dtype=np.int64)
        self.token_bytes[list(self.tokens)] = [len(token) for token in self.tokens.values()]

    def _by_tokenizers(self, text: str, control: bool) -> list[int]:
        whole = Tokenizer.from_file(os.path.join(self._folder, WHOLE_FILE))
        whole.encode_special_tokens = not control
        return whole.encode(text, add_special_tokens=False).ids

    def ids(self, text: str, control: bool = True) -> np.ndarray:
        """The token ids of a whole text, as little-endian unsigned 32-bit integers.

        A control string inside the text is one token, or ordinary text without ``control``.
        """
        if len(text) >= LONG_RUN and any(len(run) >= LONG_RUN for run in _SPACE_RUN.findall(text)):
            return np.array(self._by_tokenizers(text, control), dtype="<u4")
        encoding = self._full if _SPACE_RUN.search(text) else self._fast
        if control and any(s in text for s in CONTROL):
            return np.array(encoding.encode(text, allowed_special="all"), dtype="<u4")
        return np.array(encoding.encode_ordinary(text), dtype="<u4")


@lru_cache(maxsize=2)
def encoder(tokenizer_dir: str | None = None) -> Encoder:
    """The worker's encoder, read once from ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    return Encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
