"""Whole-batch text splitting and hashing on the UTF-8 bytes of Arrow string columns.

Python-level loops over words dominate the cost of corpus jobs, so the operators
of this package split a batch of texts into words with a few array operations and
carry each word as a 64-bit hash. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in pieces of about so many bytes, which bounds what a task holds besides them.
PIECE_BYTES = 1 << 20
_STRETCH = 1 << 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    """The first powers of an odd number modulo 2^64."""
    powers = np.full(_STRETCH + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def text_pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into pieces of whole texts of about PIECE_BYTES.

    Yields the first text's index, the bytes, and the n + 1 offsets of its n
    texts in them. A null counts as an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def byte_classes(separators: str) -> np.ndarray:
    """For each byte value: 0 if it separates words, else the byte with A-Z lower-cased."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[[ord(c) for c in separators]] = 0
    return table


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal spans anywhere.

    Spans are in order and don't overlap. The data is read in short stretches; a span
    that goes on after one is carried along.
    """
    result = np.empty(len(starts), np.uint64)
    first, going_on, power = 0, -1, 1
    sums = np.zeros(_STRETCH + 1, np.uint64)
    for begin in range(0, len(data), _STRETCH):
        part = data[begin:begin + _STRETCH]
        stop = begin + len(part)
        np.cumsum(_BYTE_VALUES[part] * _UP[:len(part)], out=sums[1:len(part) + 1])
        if going_on >= 0:
            more = int(sums[min(ends[going_on], stop) - begin]) * power
            result[going_on] = (int(result[going_on]) + more) % (1 << 64)
            power = power * int(_UP[len(part)]) % (1 << 64)
            going_on = going_on if ends[going_on] > stop else -1
        last = first + int(np.searchsorted(starts[first:], stop))
        at = starts[first:last] - begin
        result[first:last] = (sums[np.minimum(ends[first:last], stop) - begin] - sums[at]) * _DOWN[at]
        if last > first and ends[last - 1] > stop:
            going_on, power = last - 1, int(_UP[stop - starts[last - 1]])
        first = last
    result[first:] = 0  # empty spans at the very end
    return mix(result)


def stretches(data: np.ndarray, cut: Callable[[np.ndarray], int]) -> Iterator[tuple[int, int]]:
    """Cuts data into parts of about PIECE_BYTES, each as far as ``cut`` says it may go (0: it can't be cut)."""
    begin, size = 0, PIECE_BYTES
    while begin + size < len(data):
        end = cut(data[begin:begin + size])
        if end:
            yield begin, begin + end
            begin, size = begin + end, PIECE_BYTES
        else:
            size *= 2
    yield begin, len(data)


def words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and each text's first word in them."""
    def after_last_separator(part: np.ndarray) -> int:
        for end in range(len(part), 0, -4096):
            found = np.flatnonzero(classes[part[max(0, end - 4096):end]] == 0)
            if len(found):
                return max(0, end - 4096) + int(found[-1]) + 1
        return 0

    hashes, firsts, count = [], [], 0
    for begin, end in stretches(data, after_last_separator):
        inner = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        found, first = _words(classes[data[begin:end]], inner)
        hashes.append(found)
        firsts.append(first + count)
        count += len(found)
    firsts.append(np.full(len(offsets) - sum(map(len, firsts)), count))
    return np.concatenate(hashes), np.concatenate(firsts)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of bytes other than 0, which also end at each offset, and the first run from each on."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != 0
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    begins[offsets] = inside[offsets + 1]
    stops[offsets] = inside[offsets]
    starts = np.flatnonzero(begins)
    return span_hashes(data, starts, np.flatnonzero(stops)), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; of the whole text if it has fewer; none without words."""
    if not len(hashes):
        return hashes
    width = min(size, len(hashes))
    total = np.full(len(hashes) - width + 1, np.uint64(width))
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k:len(hashes) - width + 1 + k]
    return mix(total)
