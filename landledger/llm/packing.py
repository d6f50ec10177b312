"""Packing: token sequences of equal length and nearly equal attention cost.

The cost of a piece of a document is linear in its tokens (projections) plus
quadratic (attention within the piece). Each shard of documents is packed into
as few sequences as its tokens need. Pieces go from the longest down to the
sequence of lowest cost that still has room for them; a piece that fits nowhere
is cut. Shards are packed where they are read, so nothing is shuffled, and a
shard wastes less than one sequence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from landledger.llm.token_ids import encoder

SEQUENCE_TOKENS = 2048
END_ID = 1
#: A piece of n tokens costs n + n * n / QUADRATIC_FROM.
QUADRATIC_FROM = 1024
SHARD_TOKENS = 8_000_000


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pieces as rows of (document, start, length, sequence, offset), every token in one piece.

    Whole multiples of ``capacity`` fill sequences of their own. There are exactly
    ceil(sum(lengths) / capacity) sequences. Ties go to the earlier document and
    to the sequence with the lower number.
    """
    lengths = np.asarray(lengths, np.int64)
    full = lengths // capacity
    document = np.repeat(np.arange(len(lengths)), full)
    number = np.arange(len(document))
    start = (number - np.repeat(np.cumsum(full) - full, full)) * capacity
    whole = np.stack([document, start, np.full(len(document), capacity), number, np.zeros(len(document), np.int64)], 1)
    rest = lengths - full * capacity
    count = -(-int(rest.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    pieces = []
    for doc in np.argsort(-rest, kind="stable"):
        left, begin = int(rest[doc]), int(full[doc] * capacity)
        while left:
            fits = room >= left
            which = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            taken = min(left, int(room[which]))
            pieces.append((doc, begin, taken, len(whole) + which, capacity - int(room[which])))
            room[which] -= taken
            cost[which] += taken + taken * taken / QUADRATIC_FROM
            left, begin = left - taken, begin + taken
    return np.concatenate([whole, np.array(pieces, np.int64).reshape(-1, 5)])


def _packed(keys: list[pa.Array], ids: list[np.ndarray], counts: list[np.ndarray], capacity: int, first: int) -> pa.RecordBatch:
    key, ids, counts = pa.concat_arrays(keys), np.concatenate(ids), np.concatenate(counts)
    begins = np.cumsum(counts) - counts
    rows = pack_lengths(counts, capacity)
    document, start, length, sequence, offset = rows.T
    offsets = np.append(0, np.cumsum(length))
    order = np.arange(offsets[-1]) + np.repeat(begins[document] + start - offsets[:-1], length)
    tokens = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(rows), [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids[order].astype("<u4"))])
    return pa.RecordBatch.from_arrays(
        [key.take(pa.array(document)), *(pa.array(x) for x in (start, length, counts[document], sequence + first, offset)),
         tokens.cast(pa.binary())], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def ended(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adds END_ID to the ids of each text; also gives the new counts."""
    counts = np.diff(offsets) + 1
    inner = np.ones(len(ids) + len(counts), bool)
    inner[np.cumsum(counts) - 1] = False
    result = np.full(len(inner), END_ID, np.uint32)
    result[inner] = ids
    return result, counts


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Packs ``docs`` (doc_id, text): a row for each piece of a document in a sequence.

    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's; ``ids`` holds the piece's token ids as little-endian 32-bit
    integers. Each document ends with END_ID, so null and empty texts are one
    token. Repeated rows are packed as often as they occur.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        encode = encoder(tokenizer).encode
        held: tuple[list, list, list] = ([], [], [])
        size = 0

        def flush() -> pa.RecordBatch:
            return _packed(*held, capacity, sequence)

        for batch in batches:
            ids, counts = ended(*encode(batch.column(1)))
            for values, value in zip(held, (batch.column(0), ids, counts)):
                values.append(value)
            size += len(ids)
            if size >= shard_tokens:
                yield flush()
                sequence += -(-size // capacity)
                held, size = ([], [], []), 0
        if size:
            yield flush()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_with_checksums(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of ``pack`` with the CRC-32 of their ids beside the ids."""
    return pack(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece."""
    pieces = pack_with_checksums(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.drop("ids")
