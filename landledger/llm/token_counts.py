"""Token counts: how many word pieces greedy longest match makes of each text.

The vocabulary is a trie whose nodes have failure links, as in string matching
automata. Leaving a node by its link stands for a known number of finished
pieces, so one pass over a word's bytes gives its count without building pieces
or looking back. Each distinct word of a batch is counted once.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from landledger.llm.packing import tokenizer_file
from landledger.llm.text_arrays import byte_classes, span_hashes, text_pieces

KEPT_WORDS = 3_000_000
_COUNTS = pa.struct([("n_words", pa.int64()), ("n_tokens", pa.int64())])


class LongestMatch:
    """Counts the pieces of words; pieces that begin a word start with a blank."""

    def __init__(self, pieces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(False)
                node = children[node][byte]
            ends[node] = node > 0
        link: list[int | None] = [None] * len(children)
        popped = [0] * len(children)
        level = [(0, byte, node) for byte, node in children[0].items()]
        while level:
            for parent, byte, node in level:
                if ends[node]:
                    link[node], popped[node] = 0, 1
                    continue
                back, count = link[parent], popped[parent]
                while back is not None and byte not in children[back]:
                    count += popped[back]
                    back = link[back]
                if back is not None:
                    link[node], popped[node] = children[back][byte], count
            level = [(node, byte, child) for _, _, node in level for byte, child in children[node].items()]
        self._children, self._link, self._popped = children, link, popped

    def count(self, word: bytes) -> int:
        """Pieces in ``word``; 1 if no split by longest match covers it, 0 if it is empty."""
        children, link, popped = self._children, self._link, self._popped
        node, count = 0, 0
        for byte in word:
            while byte not in children[node]:
                if link[node] is None:
                    return 1
                count += popped[node]
                node = link[node]
            node = children[node][byte]
        while node:
            if link[node] is None:
                return 1
            count += popped[node]
            node = link[node]
        return count


class WordCounter:
    """Token counts of Arrow string columns, remembering the words seen before."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, "rb") as lines:
            self._match = LongestMatch([base64.b64decode(line.split()[0]) for line in lines if line.strip()])
        self._classes = byte_classes("\t\n\v\f\r ")
        self._hashes, self._counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count(self, texts: pa.Array) -> pa.Array:
        n_words, n_tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, data, offsets in text_pieces(texts):
            inside = np.append(self._classes[data] != 0, False)
            begins = np.flatnonzero(inside & ~_shifted(inside, offsets))
            closes = np.append(np.flatnonzero(~inside), len(data))
            closes = np.minimum(closes[np.searchsorted(closes, begins)], offsets[np.searchsorted(offsets, begins, "right")])
            counts = np.append(0, np.cumsum(self._of(data, begins, closes)))
            first = np.searchsorted(begins, offsets)
            n_words.append(np.diff(first))
            n_tokens.append(np.diff(counts[first]))
        return pa.StructArray.from_arrays([np.concatenate(n_words), np.concatenate(n_tokens)], fields=list(_COUNTS))

    def _of(self, data: np.ndarray, begins: np.ndarray, closes: np.ndarray) -> np.ndarray:
        hashes, first, which = np.unique(span_hashes(data, begins, closes), return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, hashes)
        known = np.append(self._hashes, np.uint64(0))[at] == hashes
        known &= at < len(self._hashes)
        counts = np.append(self._counts, 0)[at]
        raw, new = data.tobytes(), first[~known]
        count = self._match.count
        counts[~known] = [count(b" " + raw[a:b]) for a, b in zip(begins[new].tolist(), closes[new].tolist())]
        if len(self._hashes) < KEPT_WORDS:
            self._counts = np.insert(self._counts, at[~known], counts[~known])
            self._hashes = np.insert(self._hashes, at[~known], hashes[~known])
        return counts[which]


def _shifted(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether the byte before each one is inside a word of the same text."""
    before = np.append(False, inside[:-1])
    before[offsets] = False
    return before


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> WordCounter:
    return WordCounter(vocabulary)


def token_counter(vocabulary: str):
    """A function of a text column giving n_words and n_tokens.

    ``vocabulary`` is a file with a base64 piece at the start of each line. Words
    are parted by ASCII white space. Null and empty texts have no words.
    """
    return F.arrow_udf(lambda texts: _counter(vocabulary).count(texts), "struct<n_words: bigint, n_tokens: bigint>")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    count = token_counter(tokenizer_file("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", count("text").alias("c")).select("doc_id", "c.n_words", "c.n_tokens")
