"""Word and shingle hashes of whole Arrow text columns.

All functions work on UTF-8 bytes with NumPy, so a batch of texts costs a few
vector passes instead of a Python step per word.  A word is a maximal run of
bytes other than space and 0x09-0x0D; A-Z are lower-cased, nothing else is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values uniformly (the splitmix64 finalizer)."""
    with np.errstate(over="ignore"):
        v = values.astype(np.uint64, copy=True)
        v ^= v >> np.uint64(30)
        v *= np.uint64(0xBF58476D1CE4E5B9)
        v ^= v >> np.uint64(27)
        v *= np.uint64(0x94D049BB133111EB)
        v ^= v >> np.uint64(31)
    return v


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end and the n + 1 offsets; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 offsets of each text's words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # texts that touch without white space
    starts[cuts] = ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's lower-cased bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    own = data[at + np.repeat(starts, lengths)]
    powers = np.full(int(lengths.max()), _BASE, np.uint64)
    powers[0] = 1
    with np.errstate(over="ignore"):
        powers = np.cumprod(powers, dtype=np.uint64)
        terms = _BYTE_CODES[_LOWER[own]]
        terms *= powers[at]
        return mix(np.add.reduceat(terms, firsts) + lengths.astype(np.uint64))


def shingle_sets(texts: pa.Array, width: int):
    """For each text its sorted distinct hashes of `width` adjacent words.

    A text with fewer words gives one hash of its whole sequence, a text
    without words an empty set.
    """
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    with np.errstate(over="ignore"):
        full = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            full = full * _BASE + words[k:k + len(full)]
        full = mix(full)
        for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if last - first >= width:
                yield np.unique(full[first:last - width + 1])
            elif last > first:
                short = np.uint64(last - first)
                for word in words[first:last]:
                    short = short * _BASE + word
                yield mix(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
