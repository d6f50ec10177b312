"""Token ids of many texts, encoding each distinct word once.

The given tokenizers never join text across the end of a word: a token holds at
most the white space *before* a word. A text can thus be cut wherever a word
ends, each distinct part encoded once, and the ids put together.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from landledger.llm.text_arrays import span_hashes, stretches, text_pieces

#: How many distinct parts an encoder remembers: some 25 bytes each.
KEPT_PARTS = 1_000_000
#: Texts that can part others: which one is a single id depends on the tokenizer.
_MARKS = ("\n", "\n\x00\n")


class TokenEncoder:
    """Encodes Arrow string columns with one tokenizer file of the tokenizers library.

    The ids equal those of the library without ``add_special_tokens``: a special token
    that a text spells out is one id.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [x.content.encode() for x in self._tokenizer.get_added_tokens_decoder().values()]
        single = [(x, ids[0]) for x, ids in zip(_MARKS, self._encode(list(_MARKS))) if len(ids) == 1]
        self._mark, self._mark_id = single[0] if single else (None, -1)
        self._hashes = np.zeros(0, np.uint64)
        self._begins = np.zeros(0, np.int32)
        self._sizes = np.zeros(0, np.int32)
        self._pool = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the n + 1 offsets of the n texts in them."""
        ids, offsets_in_ids, total = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)], 0
        for _, data, offsets in text_pieces(column):
            done = 1
            for begin, end in stretches(data, self._cut):
                upto = np.searchsorted(offsets, end) if end < len(data) else len(offsets)
                inner = np.concatenate([[0], offsets[done:upto] - begin]).astype(np.int64)
                found, at = self._stretch(data[begin:end], inner)
                ids.append(found)
                offsets_in_ids.append(at[1:] + total)
                total, done = total + len(found), upto
        return np.concatenate(ids), np.concatenate(offsets_in_ids)

    def _cut(self, data: np.ndarray) -> int:
        """The last place where a part starts, whatever follows the data."""
        starts = self._starts(data, np.zeros(1, np.int64))
        return int(starts[max(0, np.searchsorted(starts, len(data) - max(map(len, self._special), default=0), "right") - 1)])

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where parts start: never within a special token, unless a text ends there."""
        starts, raw = _part_starts(data, offsets), data.tobytes()
        inner = [np.zeros(0, np.int64)]
        for token in self._special:
            at = raw.find(token)
            while at >= 0:
                inner.append(np.arange(at + 1, at + len(token)))
                at = raw.find(token, at + 1)
        return starts if len(inner) == 1 else np.setdiff1d(starts, np.setdiff1d(np.concatenate(inner), offsets))

    def _stretch(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = self._starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inner = at < len(self._hashes)
        known[inner] = self._hashes[at[inner]] == hashes[inner]
        begin, size = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        begin[known], size[known] = self._begins[at[known]], self._sizes[at[known]]
        pool = self._pool
        if not known.all():
            new = first[~known]
            fresh, sizes = self._encode_parts(data, starts[new], ends[new])
            size[~known] = sizes
            begin[~known] = len(pool) + np.cumsum(sizes) - sizes
            pool = np.concatenate([pool, fresh])
            if len(self._hashes) < KEPT_PARTS and len(pool) < 4 * KEPT_PARTS:
                where = at[~known]
                self._hashes = np.insert(self._hashes, where, hashes[~known])
                self._begins = np.insert(self._begins, where, begin[~known])
                self._sizes = np.insert(self._sizes, where, sizes)
                self._pool = pool
        size, begin = size[which], begin[which]
        total = np.cumsum(size)
        ids = pool[np.arange(total[-1]) + np.repeat(begin - total + size, size)]
        return ids, np.append(0, total)[np.searchsorted(starts, offsets)]

    def _encode_parts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given parts: many at once, parted by a mark, but for those that hold the mark."""
        raw = data.tobytes()
        parts = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        mark = None if self._mark is None else self._mark.strip("\n") or self._mark
        alone = np.array([mark is None or mark in part for part in parts])
        sizes, ids = np.zeros(len(parts), np.int64), np.zeros(0, np.uint32)
        found = self._encode([part for part, x in zip(parts, alone) if x])
        sizes[alone] = [len(x) for x in found]
        if alone.all():
            return np.array([i for x in found for i in x], np.uint32), sizes
        together = [part for part, x in zip(parts, alone) if not x]
        joined = [self._mark.join(together[k:k + 1000]) + self._mark for k in range(0, len(together), 1000)]
        ids = np.concatenate([np.array(x, np.uint32) for x in self._encode(joined)])
        marks = ids == self._mark_id
        sizes[~alone] = np.diff(np.flatnonzero(marks), prepend=-1) - 1
        result = np.zeros(sizes.sum(), np.uint32)
        single = np.repeat(alone, sizes)
        result[~single] = ids[~marks]
        result[single] = [i for x in found for i in x]
        return result, sizes


@lru_cache(maxsize=1)
def encoder(path: str) -> TokenEncoder:
    """The process's encoder for a tokenizer file; later tasks reuse what it has seen."""
    return TokenEncoder(path)


def _part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts start, white space follows something else, or a run of a-z ends before ASCII.

    White space outside ASCII, and punctuation that shares its first bytes, never
    ends a part; that only makes the part longer.
    """
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    one, two, three = padded[2:-1], padded[1:-2], padded[:-3]
    wide = ((two == 0xC2) & ((one == 0x85) | (one == 0xA0))) | ((three == 0xE2) & ((two == 0x80) | (two == 0x81)))
    wide |= ((three == 0xE1) & (two == 0x9A)) | ((three == 0xE3) & (two == 0x80)) | ((one >= 0x1C) & (one <= 0x1F))
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = (blank[1:] & ~blank[:-1] & ~wide[1:]) | (letter[:-1] & ~letter[1:] & (data[1:] < 128))
    begins[offsets] = True
    begins[-1] = False
    return np.flatnonzero(begins)
