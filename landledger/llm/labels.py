"""Which labelled documents the classifiers learn from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Fold:
    """Documents whose CRC-32 of the id, as text, leaves ``rest`` when divided by ``parts`` are held out."""

    parts: int
    rest: int

    def holds_out(self, doc_id: Column) -> Column:
        """True for held-out documents, and for those without an id, which no label can name."""
        return F.coalesce(F.crc32(doc_id.cast("string")) % self.parts == self.rest, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, fold: Fold, size: int) -> DataFrame:
    """At most ``size`` labelled ids outside the held-out fold, with their texts: doc_id, text, label.

    The ids are picked by their hash, so the same tables give the same sample.
    Null labels are left out; of several labels for an id the highest counts.
    The list of ids is small by its bound, so it is sent to where the texts are.
    """
    known = (labels.where(F.col(column).isNotNull() & ~fold.holds_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(column).cast("double").alias("label")))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
