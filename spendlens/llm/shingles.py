"""Word shingles of many texts at once, hashed with numpy.

Words are what lies between ASCII white space, with A-Z lower-cased. A shingle is a run of
``WIDTH`` words; a text with fewer words (but at least one) is one shingle as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WIDTH = 5
# Text is worked on in blocks of about this many bytes, so that memory stays bounded.
BLOCK_BYTES = 1 << 18

_random = np.random.default_rng(20_011)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(1, 2**63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHORT = _random.integers(1, 2**63, WIDTH, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CODE_OF_BYTE = _BYTE_CODES[_LOWER]
_CODE_OF_BYTE[[0x20, *range(0x09, 0x0E)]] = 0


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of the base and of its inverse."""
    return np.cumprod(np.full(1 << bits, _BASE)), np.cumprod(np.full(1 << bits, _INVERSE_BASE))


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 4000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of consecutive texts; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each shingle, index of its text), in text order, repeats included."""
    n = len(offsets) - 1
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[offsets[:-1]] = True
    space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    is_start = ~space
    is_start[1:] &= space[:-1] | begins[1:-1]
    starts = np.flatnonzero(is_start)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    powers, inverse = _powers(max(len(data), BLOCK_BYTES).bit_length())
    sums = np.cumsum(_CODE_OF_BYTE[data] * powers[: len(data)])
    before = np.append(np.uint64(0), sums[starts[1:] - 1])
    words = _mix(np.diff(before, append=sums[-1]) * inverse[starts])
    owner = np.searchsorted(offsets, starts, side="right") - 1

    hashes = np.zeros(0, dtype=np.uint64)
    of = np.zeros(0, dtype=np.int64)
    if len(words) >= WIDTH:
        runs = len(words) - WIDTH + 1
        hashes = sum(words[k : k + runs] * _PLACES[k] for k in range(WIDTH))
        inside = owner[:runs] == owner[WIDTH - 1 :]
        hashes, of = _mix(hashes[inside]), owner[:runs][inside]
    counts = np.bincount(owner, minlength=n)
    short = np.flatnonzero((counts > 0) & (counts < WIDTH))
    if len(short):
        first = np.searchsorted(owner, short)
        whole = _SHORT[counts[short]].copy()
        for k in range(WIDTH - 1):
            has = counts[short] > k
            whole[has] += words[first[has] + k] * _PLACES[k]
        hashes, of = np.concatenate([hashes, _mix(whole)]), np.concatenate([of, short])
        order = np.argsort(of, kind="stable")
        hashes, of = hashes[order], of[order]
    return hashes, of


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, data, offsets in text_blocks(texts):
        hashes, of = hash_shingles(data, offsets)
        bounds = np.searchsorted(of, np.arange(len(offsets)))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            found = np.sort(hashes[a:b])
            yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found
