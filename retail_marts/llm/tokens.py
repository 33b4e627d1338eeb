"""64-bit hashes of all words of a batch of texts, computed on whole byte buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20  # bytes hashed at once

# Kind of each byte; a word is a run of bytes of one kind, and kind 0 separates words.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
WORDS = np.where(SPACES, 0, 1).astype(np.uint8)
_PLAIN = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
WORDS_AND_MARKS = np.where(SPACES, 0, np.where(_PLAIN, 1, 2)).astype(np.uint8)

_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_OF_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts and the last one ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, kinds: np.ndarray = WORDS, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for text i the range ``bounds[i]:bounds[i + 1]`` of its words.

    ``fold`` lower-cases A-Z.  A null text has no words.  The hash is a polynomial in a
    fixed odd base with a random value for each byte, so that a whole buffer is hashed by
    a few array operations.
    """
    data, offsets = text_bytes(texts)
    kind = kinds[data]
    begins = kind != 0
    begins[1:] &= kind[1:] != kind[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = kind[first] != 0
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    value = np.where(kinds != 0, _OF_BYTE[_FOLD] if fold else _OF_BYTE, np.uint64(0))
    power = inverse = np.ones(0, np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK)))
        low, high = starts[at], starts[to] if to < len(starts) else len(data)
        if high - low > len(power):
            power = np.cumprod(np.full(high - low, _BASE))
            inverse = np.cumprod(np.full(high - low, _BASE_INVERSE))
        begin = starts[at:to] - low
        hashes[at:to] = np.add.reduceat(value[data[low:high]] * power[: high - low], begin) * inverse[begin]
        at = to
    return mix(hashes), np.searchsorted(starts, offsets)


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each ordered pair; nesting it gives longer n-grams."""
    return mix(left * np.uint64(3) + right + np.uint64(0x632BE59BD9B4E019))


def portions(texts: pa.Array, size: int = 1 << 22) -> list[tuple[int, int]]:
    """Ranges of ``texts`` of about ``size`` bytes each; every text lies whole in one of them."""
    _, offsets = text_bytes(texts)
    cuts = np.unique(np.searchsorted(offsets, np.arange(0, offsets[-1] + size, size)).clip(0, len(texts)))
    cuts = np.unique([0, *cuts.tolist(), len(texts)])
    return list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
