"""Words of a text as 64-bit keys, and keys of word sequences.

A word is a maximal run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text has no words.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SPACES = b" \t\n\v\f\r"
_BLOCK = 1 << 17  # bytes; every Python worker holds two tables of as many numbers
_RANDOM = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_AS_WRITTEN = _RANDOM.copy()
_AS_WRITTEN[list(_SPACES)] = 0
_LOWERED = _AS_WRITTEN.copy()
_LOWERED[65:91] = _LOWERED[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(int(_MIX), _BLOCK)
_DOWN = _powers(pow(int(_MIX), -1, 1 << 64), _BLOCK)


def mixed(keys: np.ndarray) -> np.ndarray:
    """The keys with their bits spread evenly."""
    out = keys ^ (keys >> np.uint64(31))
    out *= _MIX
    out ^= out >> np.uint64(29)
    return out


def _encoded(text: str | bytes | None) -> bytes:
    if isinstance(text, bytes):
        return text
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = _AS_WRITTEN[np.frombuffer(data, np.uint8)] != 0
    edges = np.diff(solid)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _block_keys(data: bytes, values: np.ndarray, stem: int | None) -> np.ndarray:
    """A word's key: the sum of its bytes' values times powers of a base, found as the
    difference of two running sums over the whole block."""
    size = len(data)
    up, down = (_UP, _DOWN) if size < _BLOCK else (
        _powers(int(_MIX), size + 1), _powers(int(_DOWN[1]), size + 1))
    starts, ends = word_spans(data)
    if stem is not None:
        ends = np.minimum(ends, starts + stem)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values[np.frombuffer(data, np.uint8)] * up[:size], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def byte_keys(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keys of the byte runs from `starts` to before `ends`; equal for equal runs. The runs
    come in order and don't overlap."""
    at, out = 0, [np.empty(0, np.uint64)]
    while at < len(starts):
        first = starts[at]
        after = max(at + 1, int(np.searchsorted(ends, first + _BLOCK - 1, "right")))
        values = _RANDOM[np.frombuffer(data[first:ends[after - 1]], np.uint8)]
        out.append(span_keys(values, starts[at:after] - first, ends[at:after] - first))
        at = after
    return np.concatenate(out)


def word_keys(text: str | bytes | None, lower: bool = False, stem: int | None = None) -> np.ndarray:
    """One unsigned 64-bit key per word of the text, equal for equal words; `lower` maps
    A-Z to a-z and nothing else, `stem` keeps only the first bytes of each word. Very long texts are read in blocks of whole words."""
    data, values = _encoded(text), _LOWERED if lower else _AS_WRITTEN
    if len(data) < _BLOCK:
        return _block_keys(data, values, stem)
    starts, ends = word_spans(data)
    out, at = [], 0
    while at < len(starts):
        after = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK - 1, "right")))
        out.append(_block_keys(data[starts[at]:ends[after - 1]], values, stem))
        at = after
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def sequence_keys(keys: np.ndarray, size: int) -> np.ndarray:
    """Keys of all runs of `size` consecutive words; empty if there are fewer words."""
    count = len(keys) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = keys[:count].copy()
    for j in range(1, size):
        out *= _STEP
        out += keys[j:j + count]
    return mixed(out)


def span_keys(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keys of the word runs from `starts` to before `ends`, of any lengths; equal for
    equal runs."""
    up, down = (_UP, _DOWN) if len(keys) < _BLOCK else (
        _powers(int(_MIX), len(keys)), _powers(int(_DOWN[1]), len(keys)))
    sums = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys * up[:len(keys)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct keys of the `size`-word shingles of a lower-cased text. A text of
    fewer words has its whole sequence as the one shingle; a text without words has none."""
    keys = word_keys(text, lower=True)
    return np.unique(sequence_keys(keys, min(size, len(keys)))) if len(keys) else keys
