"""Document fingerprints: one-permutation MinHash in a few packed bits per bin.

Each word shingle is hashed once. The hash's upper bits choose one of BINS bins,
which keeps the smallest hash. An empty bin takes the value of a filled one, which
is chosen by a random order that all documents share ("optimal densification"),
so that equal choices mean equal sets. Only BITS low-order bits of each value are
stored; the share of bins that agree by chance is taken out of the likeness.

All of it is built-in functions on one row; nothing is exploded or regrouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

SHINGLE_WORDS = 5
BINS = 128
#: Bits kept of each bin; one hexadecimal digit.
BITS = 4
#: Bin i, if empty, first looks at the bins (i * factor + shift) modulo BINS, then at all others by a hash.
PROBES = [(37, 59), (101, 22), (13, 91), (75, 6), (53, 117), (29, 44), (119, 83), (5, 31), (91, 70), (67, 103)]
_DIGITS = 15
_HASH_BITS = 48


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shingle_hashes(text: Column) -> Column:
    """A hash of each run of five words in lower case; of the whole text if it has fewer."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def runs(w: Column) -> Column:
        last = F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))

    return _let(words, runs)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as BINS hexadecimal digits. Null and empty texts share one."""
    width = _HASH_BITS - (BINS.bit_length() - 1)
    # The largest value of each bin stands for "empty", so that every bin has a smallest value.
    empty = F.transform(F.sequence(F.lit(1), F.lit(BINS)), lambda b: b.cast("long") * (1 << width) - 1)
    hashes = F.transform(_shingle_hashes(text), lambda h: F.shiftrightunsigned(h, 64 - _HASH_BITS))

    def smallest(h: Column) -> Column:
        return F.filter(h, lambda x, i: (i == 0) | (F.shiftright(x, width) != F.shiftright(F.get(h, i - 1), width)))

    def marked(bins: Column) -> Column:
        return F.transform(bins, lambda x: F.when(x.bitwiseAND(F.lit((1 << width) - 1)) != (1 << width) - 1, x))

    def dense(bins: Column) -> Column:
        """Each bin's value, or that of the filled bin that comes first in the bin's own order of all bins."""
        def first_filled(x: Column, i: Column) -> Column:
            tried = [F.get(bins, (i * factor + shift) % BINS) for factor, shift in PROBES]
            others = F.transform(F.filter(bins, lambda y: y.isNotNull()), lambda y: F.struct(
                F.hash(i, F.shiftright(y, width)).alias("order"), y.alias("value")))
            return F.coalesce(x, *tried, F.array_min(others)["value"])

        return F.transform(bins, first_filled)

    values = _let(F.sort_array(F.concat(hashes, empty)), lambda h: _let(marked(smallest(h)), dense))
    return F.array_join(F.transform(values, lambda v: F.lower(F.hex(F.coalesce(v, F.lit(0)) % (1 << BITS)))), "")


def likeness(one: Column, other: Column) -> Column:
    """The estimated Jaccard likeness of two fingerprints' shingle sets, from 0 to 1."""
    agreeing = F.lit(0)
    for at in range(1, BINS + 1, _DIGITS):
        size = min(_DIGITS, BINS + 1 - at)
        differing = F.conv(F.substring(one, at, size), 16, 10).cast("long").bitwiseXOR(F.conv(F.substring(other, at, size), 16, 10).cast("long"))
        marks = _let(differing, lambda x: F.bit_count((
            x.bitwiseOR(F.shiftright(x, 1)).bitwiseOR(F.shiftright(x, 2)).bitwiseOR(F.shiftright(x, 3))).bitwiseAND(F.lit(int("1" * size, 16)))))
        agreeing = agreeing + (size - marks)
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (agreeing / BINS - chance) / (1 - chance))


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Adds ``next`` to each row of ``docs`` (doc_id, ...): the row after it by doc_id, as a struct.

    After the last comes the first; null ids come before all others; rows that
    share an id follow each other by their text. The ids are cut into ranges of
    about equal size. The row that begins a range also goes to the end of the range
    before it, so that each range is complete by itself.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    low, bounds = docs.agg(F.min(key), F.percentile_approx(key, [k / ranges for k in range(1, ranges)], 100 * ranges)).first()
    if low is None:
        return docs.withColumn("next", F.struct(*docs.columns))
    bounds = sorted({*(bounds or []), low})
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    begins = F.array(*[F.lit(x) for x in bounds])
    number = F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(begins, at + step - 1) <= key), at + step).otherwise(at))
    copies = F.when(F.get(begins, F.col("range") - 1) == key, F.array(
        F.struct(F.col("range"), F.lit(False).alias("copy")),
        F.struct(F.when(F.col("range") == 1, len(bounds)).otherwise(F.col("range") - 1).alias("range"), F.lit(True).alias("copy")))
    ).otherwise(F.array(F.struct(F.col("range"), F.lit(False).alias("copy"))))
    placed = docs.withColumn("range", number).withColumn("place", F.explode(copies)).drop("range")
    order = Window.partitionBy("place.range").orderBy("place.copy", F.col("doc_id").asc_nulls_first(), "text")
    return (placed.withColumn("next", F.struct(*[F.lead(x).over(order).alias(x) for x in docs.columns])).where("not place.copy").drop("place"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each, and how alike they look.

    The edited copy ends in as much of the next document's beginning as makes up a
    quarter of the text.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"))), ranges)
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = pairs.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")), F.substring("next.text", F.lit(1), cut)))
    found = edited.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next.fingerprint")).alias("near_next"))
