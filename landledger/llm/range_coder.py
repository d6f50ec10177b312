"""An adaptive range coder for token ids, in independent blocks.

Two tables per block remember which id last followed the previous one and the
previous two. How often each prediction has held lately, given how sure its table
is, sets its share of the coding interval; the rest is shared out by the ids'
frequencies in the segment. A block starts with empty tables, so any block can be
read alone, and each has a checksum.

Thousands of blocks are coded in step: the n-th ids of all blocks at once, as
arrays. A block's bytes don't depend on the others.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1024
_MAGIC, _TWO_PARTS = b"IDS1", b"IDS2"
_SLOTS = 256
_TOTAL_BITS = 24
_ORDER0_BITS = 20
_TOTAL, _ORDER0 = 1 << _TOTAL_BITS, 1 << _ORDER0_BITS
_WIDTH, _LOW, _UNIT = 56, 32, 24  # the interval has 33 to 56 bits; 24 leave at once


class _Predictor:
    """The state of all blocks' predictions: per context an id, and from 1 to 3 how sure it is (0: none yet)."""

    def __init__(self, blocks: int):
        self._row, self._base = np.arange(blocks) * _SLOTS, np.arange(blocks) * 4
        self._tables = [np.zeros(blocks * _SLOTS, np.int32) for _ in range(2)]
        start = (np.array([0, 0.1, 0.5, 0.8]) * 65536).astype(np.int64)
        self._holds = [np.tile(start, blocks) for _ in range(2)]
        self._last = self._before = np.zeros(blocks, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids after two and one known ids (-1: none), and their shares of the interval."""
        last = self._last
        self._at = (self._row + ((last * 40503 + self._before * 30011) >> 4 & (_SLOTS - 1)), self._row + (last & (_SLOTS - 1)))
        self._seen = [table[at] for table, at in zip(self._tables, self._at)]
        self._sure = [seen & 3 for seen in self._seen]
        self._slots = [self._base + sure for sure in self._sure]
        self._rates = [holds[slots] for holds, slots in zip(self._holds, self._slots)]
        self._ids = two, one = [(seen >> 2) - 1 for seen in self._seen]
        room = _TOTAL - _ORDER0
        share = (self._rates[0] * room) >> 16
        return two, one, share, ((self._rates[1] * (room - share)) >> 16) * (one != two)

    def learn(self, ids: np.ndarray) -> None:
        new = ((ids + 1) << 2) + 1
        for table, at, seen, sure, holds, slots, rates, guess in zip(
                self._tables, self._at, self._seen, self._sure, self._holds, self._slots, self._rates, self._ids):
            held = guess == ids
            holds[slots] = rates + ((held * 65000 - rates) >> 5)
            table[at] = np.where(held, seen + (sure < 3), np.where(sure > 1, seen - 1, new))
        self._before, self._last = self._last, ids.astype(np.int64)


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur, and whole shares of 2^20 for them, each at least 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    shares = 1 + counts * max(0, _ORDER0 - len(symbols)) // max(1, len(ids))
    if len(shares):
        shares[shares.argmax()] += _ORDER0 - shares.sum()
    return symbols.astype(np.int64), shares


def _steps(count: int) -> list[tuple[int, int]]:
    """How many blocks still have an n-th id, for each n: all but the last block are full."""
    blocks, rest = -(-count // BLOCK_IDS), count % BLOCK_IDS or BLOCK_IDS
    return [(n, blocks - (n >= rest)) for n in range(min(count, BLOCK_IDS))]


def encode(ids: np.ndarray) -> bytes:
    """A segment of token ids (below 2^29) as bytes."""
    count = len(ids)
    blocks = -(-count // BLOCK_IDS)
    symbols, shares = _frequencies(ids)
    if len(symbols) > _ORDER0 // 2:  # too many to give each a share: two parts with frequencies of their own
        half = blocks // 2 * BLOCK_IDS
        first = encode(ids[:half])
        return _TWO_PARTS + struct.pack("<QQ", len(first), half) + first + encode(ids[half:])
    begins = np.cumsum(shares) - shares
    table = np.full(blocks * BLOCK_IDS, symbols[0] if count else 0, np.int32)
    table[:count] = ids
    table = np.ascontiguousarray(table.reshape(blocks, BLOCK_IDS).T)
    number = np.searchsorted(symbols, table).astype(np.int32)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, (1 << _WIDTH) - 1, np.uint64)
    out, used = np.zeros((blocks, BLOCK_IDS + 4), np.uint32), np.zeros(blocks, np.int64)
    predictor = _Predictor(blocks)

    def carry_and_shift(rows: np.ndarray) -> None:
        out[rows, used[rows]] = low[rows] >> np.uint64(_LOW)
        used[rows] += 1
        low[rows] = (low[rows] & np.uint64((1 << _LOW) - 1)) << np.uint64(_UNIT)

    for n, active in _steps(count):
        two, one, share, other = predictor.predict()
        x = table[n]
        which, known = number[n], share + other
        rest, begin = _TOTAL - known, begins[which]
        first = known + ((begin * rest) >> _ORDER0_BITS)
        last = known + (((begin + shares[which]) * rest) >> _ORDER0_BITS)
        by_two, by_one = (x == two) & (share > 0), (x == one) & (other > 0)
        first = np.where(by_two, 0, np.where(by_one, share, first))
        last = np.where(by_two, share, np.where(by_one, known, last))
        unit = size >> np.uint64(_TOTAL_BITS)
        if active < blocks:
            first[active:], last[active:], unit[active:] = 0, 1, size[active:]
        low += unit * first.astype(np.uint64)
        size = unit * (last - first).astype(np.uint64)
        over = np.flatnonzero(low >> np.uint64(_WIDTH))
        if len(over):
            out[over, used[over] - 1] += 1
            low[over] &= np.uint64((1 << _WIDTH) - 1)
        small = np.flatnonzero(size < np.uint64(1 << _LOW))
        if len(small):
            carry_and_shift(small)
            size[small] <<= np.uint64(_UNIT)
        predictor.learn(x)
    for _ in range(3):
        carry_and_shift(np.arange(blocks))
    for k in range(out.shape[1] - 1, 0, -1):  # units that a carry has filled pass it on
        out[:, k - 1] += out[:, k] >> _UNIT
        out[:, k] &= (1 << _UNIT) - 1
    filled = np.arange(out.shape[1]) < used[:, None]
    body = out[filled].astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
    raw = np.asarray(ids).astype("<u4").tobytes()
    sums = [zlib.crc32(raw[k:k + 4 * BLOCK_IDS]) for k in range(0, len(raw), 4 * BLOCK_IDS)]
    head = zlib.compress(np.concatenate([np.diff(symbols, prepend=0), shares]).astype("<u4").tobytes()
                         + used.astype("<u4").tobytes() + np.array(sums, "<u4").tobytes())
    return _MAGIC + struct.pack("<QII", count, len(symbols), len(head)) + head + body


def decode(segment: bytes, block: int | None = None) -> np.ndarray:
    """The ids of a segment, or of one of its blocks; ValueError if a block that is read doesn't match its checksum."""
    if segment[:4] == _TWO_PARTS:
        size, half = struct.unpack_from("<QQ", segment, 4)
        first, second = segment[20:20 + size], segment[20 + size:]
        if block is None:
            return np.concatenate([decode(first), decode(second)])
        return decode(first, block) if block * BLOCK_IDS < half else decode(second, block - half // BLOCK_IDS)
    if segment[:4] != _MAGIC:
        raise ValueError("not a segment of token ids")
    count, kinds, size_of_head = struct.unpack_from("<QII", segment, 4)
    body = 20 + size_of_head
    head = np.frombuffer(zlib.decompress(segment[20:body]), "<u4").astype(np.int64)
    blocks = -(-count // BLOCK_IDS)
    symbols, shares, used, sums = np.split(head, [kinds, 2 * kinds, 2 * kinds + blocks])
    at = np.cumsum(used) - used
    if block is not None:
        at, sums, blocks, count = at[[block]], sums[[block]], 1, min(BLOCK_IDS, count - block * BLOCK_IDS)
    symbols, begins = np.cumsum(symbols), np.cumsum(shares) - shares
    find = np.repeat(np.arange(kinds), shares)
    units = np.frombuffer(segment, np.uint8, offset=body).reshape(-1, 3).astype(np.uint64)
    units = np.append(units[:, 0] | units[:, 1] << np.uint64(8) | units[:, 2] << np.uint64(16), np.zeros(3, np.uint64))
    code = (units[at] << np.uint64(_LOW)) | (units[at + 1] << np.uint64(8)) | (units[at + 2] >> np.uint64(16))
    spare, at = units[at + 2] & np.uint64(0xFFFF), at + 3
    size = np.full(blocks, (1 << _WIDTH) - 1, np.uint64)
    table = np.zeros((BLOCK_IDS, blocks), np.int64)
    predictor = _Predictor(blocks)
    for n, active in _steps(count):
        two, one, share, other = predictor.predict()
        unit = size >> np.uint64(_TOTAL_BITS)
        value = np.minimum((code // unit).astype(np.int64), _TOTAL - 1)
        known, rest = share + other, _TOTAL - share - other
        which = find[np.clip((((value - known + 1) << _ORDER0_BITS) - 1) // rest, 0, _ORDER0 - 1)]
        first = known + ((begins[which] * rest) >> _ORDER0_BITS)
        last = known + (((begins[which] + shares[which]) * rest) >> _ORDER0_BITS)
        by_two = value < share
        by_one = ~by_two & (value < known)
        x = np.where(by_two, two, np.where(by_one, one, symbols[which]))
        first = np.where(by_two, 0, np.where(by_one, share, first))
        last = np.where(by_two, share, np.where(by_one, known, last))
        code -= unit * first.astype(np.uint64)
        size = unit * (last - first).astype(np.uint64)
        small = np.flatnonzero(size < np.uint64(1 << _LOW))
        if len(small):
            size[small] <<= np.uint64(_UNIT)
            new = units[np.minimum(at[small], len(units) - 1)]
            code[small] = (code[small] << np.uint64(_UNIT)) | (spare[small] << np.uint64(8)) | (new >> np.uint64(16))
            spare[small] = new & np.uint64(0xFFFF)
            at[small] += 1
        table[n, :active] = x[:active]
        predictor.learn(x)
    ids = table.T.reshape(-1)[:count].astype("<u4")
    raw = ids.tobytes()
    for k, expected in enumerate(sums):
        if zlib.crc32(raw[4 * BLOCK_IDS * k:4 * BLOCK_IDS * (k + 1)]) != expected:
            raise ValueError(f"block {k if block is None else block} doesn't match its checksum")
    return ids
