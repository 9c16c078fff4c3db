"""Hash every word of a column of texts at once, straight from Arrow buffers.

Words are runs of bytes other than the ASCII white space characters, with A-Z
lower-cased. Nothing here makes a Python object per word, so a task handles
long texts at the speed of array operations. Memory is bounded by ``PIECE``
bytes of text plus the results, whatever the length of one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once. Python workers keep the memory of their largest step, so this is small; results do not depend on it.
PIECE = 1 << 19
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _values(table: np.ndarray) -> np.ndarray:
    """A 64-bit value per byte, equal for the two cases of an ASCII letter."""
    value = mix(table.astype(np.uint64) + np.uint64(1))
    value[65:91] = value[97:123]
    return value


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = _values(np.arange(256))


class Powers(NamedTuple):
    """Powers of an odd base modulo 2^64 and of its inverse."""

    up: np.ndarray
    down: np.ndarray

    @classmethod
    def of(cls, n: int) -> Powers:
        base = int(_MIX) | 1
        back = pow(base, -1, 1 << 64)

        def run(x: int) -> np.ndarray:
            steps = np.full(n, x, np.uint64)
            steps[:1] = 1
            return np.multiply.accumulate(steps)

        return cls(run(base), run(back))


_powers = Powers.of(0)


def _powers_for(n: int) -> Powers:
    global _powers
    if len(_powers.up) < n:
        _powers = Powers.of(max(n, PIECE + 4096))
    return _powers


class Words(NamedTuple):
    """The words of a column: hash and byte range of each, and where each text's words begin.

    Words of text ``i`` are ``first[i]`` to ``first[i + 1]``. ``start`` and
    ``end`` count bytes from the beginning of the column's data.
    """

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array without nulls, and the offset of each text in them."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``PIECE`` bytes of text, so that results are bounded too."""
    _, offsets = buffers(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def words(texts: pa.Array) -> Words:
    """Every word of a string array without nulls."""
    data, offsets = buffers(texts)
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low, high in _pieces(data, offsets):
        part = data[low:high]
        full = ~_SPACE[part]
        new = full.copy()
        new[1:] &= ~full[:-1]
        inner = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
        new[inner] = full[inner]
        start = np.flatnonzero(new)
        if not len(start):
            continue
        last = full.copy()
        last[:-1] &= ~full[1:] | new[1:]
        end = np.flatnonzero(last) + 1
        power = _powers_for(len(part))
        value = _VALUE[part]
        value *= power.up[: len(part)]
        value[~full] = 0
        hashes.append(mix(np.add.reduceat(value, start) * power.down[start] + (end - start).astype(np.uint64)))
        starts.append(start + low)
        ends.append(end + low)
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), start, np.concatenate(ends), np.searchsorted(start, offsets))


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the data after white space or between texts, about every ``PIECE`` bytes."""
    low, n = 0, len(data)
    while low < n:
        high = min(n, low + PIECE)
        while high < n:
            border = offsets[np.searchsorted(offsets, high, side="right") - 1]
            space = np.flatnonzero(_SPACE[data[max(low, high - 4096) : high]])
            if border > low or len(space):
                high = max(int(border) if border > low else 0, max(low, high - 4096) + int(space[-1]) + 1 if len(space) else 0)
                break
            high = min(n, high + PIECE)
        yield low, high
        low = high


def grams(word: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``n`` words from each word on, and whether all lie in one text."""
    out = np.zeros(len(word.hash), np.uint64)
    for k in range(n):
        out[: len(out) - k] = (out[: len(out) - k] ^ word.hash[k:]) * _MIX + np.uint64(k)
    room = np.repeat(word.first[1:], np.diff(word.first)) - np.arange(len(out))
    return mix(out), room >= n


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Per text its distinct ``n``-word shingles, hashed and sorted.

    A text of fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    word = words(texts)
    gram, whole = grams(word, n)
    out = []
    for low, high in zip(word.first[:-1], word.first[1:], strict=True):
        if high - low >= n:
            out.append(np.unique(gram[low : high - n + 1]))
        elif high > low:
            short = np.uint64(high - low)
            for h in word.hash[low:high]:
                short = mix(np.array([short ^ h]))[0]
            out.append(np.array([short], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
