"""Token files: the token ids of a corpus, in document order, range-coded.

A folder of token files is written and committed by Spark as Parquet. Each row is
one segment: the coded ids of some whole documents (see ``range_coder``), the
documents' ids and token counts, and where the segment stands in the order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from landledger.llm import range_coder
from landledger.llm.packing import ended, tokenizer_file
from landledger.llm.token_ids import encoder
from landledger.session import work_root

SEGMENT_TOKENS = 4_000_000


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Writes the ids of ``docs`` (doc_id, text) to a new folder, in ascending doc_id order.

    Each document ends with the end id, so null and empty texts are one token. Null
    ids come first; rows that share an id are ordered by text. A segment is closed
    once it holds ``segment_tokens``; a document is never parted.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, begin = TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def segment() -> pa.RecordBatch:
            keys, ids, counts = zip(*held)
            keys, counts, coded = pa.concat_arrays(keys), np.concatenate(counts), range_coder.encode(np.concatenate(ids))
            row = [pa.array([x]) for x in (part, begin, int(counts.sum()))]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (keys, pa.array(counts))]
            return pa.RecordBatch.from_arrays([*row, *lists, pa.array([coded], pa.binary())],
                                              ["part", "begin", "n_tokens", "doc_ids", "counts", "segment"])

        for batch in batches:
            ids, counts = ended(*encoder(tokenizer).encode(batch.column(1)))
            held.append((batch.column(0), ids, counts))
            size = sum(len(x[1]) for x in held)
            if size >= segment_tokens:
                yield segment()
                held, begin = [], begin + size
        if held:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange(ranges, F.col("doc_id").asc_nulls_first())
    ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text").mapInArrow(
        run, f"part long, begin long, n_tokens long, doc_ids array<{kind}>, counts array<long>, segment binary").write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reads a folder of token files: doc_id, start, and ids as little-endian 32-bit integers.

    ``start`` counts the ids of all documents before. Damaged blocks raise an error.
    """
    files = spark.read.parquet(folder)
    # One row for each part that was written, however large the corpus is.
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select("part", before.alias("before"))
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                begin, keys, counts, segment = (batch.column(c)[k] for c in range(4))
                ids = range_coder.decode(segment.as_py())
                ends = np.cumsum(counts.values.to_numpy(zero_copy_only=False))
                offsets = np.append(0, ends)
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends), [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(begin.as_py() + offsets[:-1]), data.cast(pa.binary())], ["doc_id", "start", "ids"])

    segments = files.join(F.broadcast(parts), "part").select((F.col("begin") + F.col("before")).alias("begin"), "doc_ids", "counts", "segment")
    return segments.mapInArrow(run, f"doc_id {kind}, start long, ids binary")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the token files of all documents and reads them back, with a checksum per document."""
    folder = f"{work_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
