"""N-gram Jaccard join: groups of documents whose word shingles are nearly the same.

Two documents link if their shingle sets overlap by a percentage of their union.
The join never compares documents that cannot link:

1. Equal sets are one node from here on.
2. A set can only link if enough of its first shingles, in hash order, also occur
   in another set. This drops most documents, and all that merely share a passage.
3. The others order their shingles from the rarest on. Linked sets share one of
   the first few ("prefix"), so sets joined through shared prefix shingles form
   candidate groups, and no link leaves a group.
4. Within a group, length, positional and suffix filters thin out the pairs. What
   remains is verified on the whole sets, once per pair, unless both documents are
   already known to belong together. Large groups are compared in tiles.

No step lists the pairs of a group, and no documents are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from landledger.llm.components import components, looked_up
from landledger.llm.text_arrays import byte_classes, mix, shingles, text_pieces, words
from landledger.session import work_root

SHINGLE_WORDS = 5
PERCENT = 80
#: Groups with more shingles are compared in tiles of about twice so many.
TILE_SHINGLES = 2_000_000
#: Bits of the table of documents that may link; a false alarm only costs time.
TABLE_BITS = 1 << 26
#: Step 2 looks at so many percent more of a set's shingles than a linked set can lack.
MORE_PERCENT = 10
_HISTOGRAM = 16
_OPEN, _SHARED = -1, -2


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order; none for texts without words."""
    classes = byte_classes("\t\n\v\f\r ")
    for _, data, offsets in text_pieces(texts):
        hashes, first = words(data, offsets, classes)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(shingles(hashes[a:b], size).view(np.int64))


def _node(grams: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(np.bitwise_xor.reduce(mix(grams.view(np.uint64) + np.uint64(1)))) - (1 << 63)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n (the size of its set) and node (null if it is empty) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(g), _node(g) if len(g) else None) for g in shingle_sets(batch.column(1), size)]
            n, node = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(node, pa.int64())], ["doc_id", "n", "node"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n long, node long")


def _grams(texts: DataFrame, size: int, places) -> DataFrame:
    """A row (gram, node, n) for each shingle of the texts whose ``place`` is set in the table ``places``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(1).to_numpy()
            text = batch.column(0).filter(pa.array((places.value[place >> 3] >> (place & 7)) & 1 == 1))
            for at in range(0, len(text), 1000):
                sets = [g for g in shingle_sets(text.slice(at, 1000), size) if len(g)]
                if sets:
                    sizes = np.array([len(g) for g in sets])
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                        np.concatenate(sets), np.repeat([_node(g) for g in sets], sizes), np.repeat(sizes, sizes))], ["gram", "node", "n"])

    return texts.mapInArrow(run, "gram long, node long, n long")


def _rows(key: np.ndarray, node: np.ndarray, kind: int | np.ndarray) -> pa.RecordBatch:
    kind = np.broadcast_to(np.asarray(kind, np.int32), key.shape)
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(node), pa.array(kind)], ["key", "node", "kind"])


def _first_grams(docs: DataFrame, size: int, part: int) -> DataFrame:
    """The first ``part`` percent of each set's shingles, in hash order, summed up by batch.

    A shingle of several sets in a batch is known to be shared: those sets count it
    at once, and one row (key = shingle, kind = SHARED) tells the other batches. A
    shingle of one set gives a row of kind OPEN. Each set of a batch gives a row
    with key = node and kind = its shingles that are known to be shared.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_node(g): g[:len(g) * part // 100 + 1] for g in shingle_sets(batch.column(0), size) if len(g)}
            if not sets:
                continue
            nodes = np.array(list(sets))
            grams = np.concatenate(list(sets.values()))
            owner = np.repeat(np.arange(len(nodes)), [len(g) for g in sets.values()])
            order = np.argsort(grams, kind="stable")
            grams, owner = grams[order], owner[order]
            first = np.append(True, grams[1:] != grams[:-1])
            shared = ~first
            shared[:-1] |= ~first[1:]
            yield _rows(nodes, nodes, np.bincount(owner[shared], minlength=len(nodes)))
            yield _rows(grams[~shared], nodes[owner[~shared]], _OPEN)
            yield _rows(grams[shared & first], np.zeros((shared & first).sum(), np.int64), _SHARED)

    return docs.select("text").mapInArrow(run, "key long, node long, kind int")


def _shared_counts(rows: DataFrame) -> DataFrame:
    """Settles the OPEN rows of ``_first_grams``: node, shared, batches (in which the set occurs).

    Reads the rows of a partition in the order of their keys. No more than one key
    is held back, and a key has a row per batch of documents at most.
    """
    def settle(key: np.ndarray, node: np.ndarray, kind: np.ndarray) -> pa.RecordBatch:
        known = kind >= 0
        total = [node[known]], [kind[known]], [np.ones(known.sum(), np.int64)]
        key, node, kind = key[~known], node[~known], kind[~known]
        if len(key):
            begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            times = np.diff(np.append(begins, len(key)))
            shared = np.minimum.reduceat(kind, begins) == _SHARED
            shared |= np.minimum.reduceat(node, begins) != np.maximum.reduceat(node, begins)
            found, count = np.unique(node[np.repeat(shared, times) & (kind == _OPEN)], return_counts=True)
            for values, value in zip(total, (found, count, np.zeros(len(found), np.int64))):
                values.append(value)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in total], ["node", "shared", "batches"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
        for batch in batches:
            rows = [np.concatenate([a, b.to_numpy()]) for a, b in zip(held, batch.columns)]
            last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            if last:
                yield settle(*(x[:last] for x in rows))
            held = [x[last:] for x in rows]
        if len(held[0]):
            yield settle(*held)

    return rows.mapInArrow(run, "node long, shared long, batches long")


def _may_link(docs: DataFrame, sets: DataFrame, size: int, spared: int) -> DataFrame:
    """One document of each node that step 2 can't rule out: doc_id. ``spared``: 100 less the percentage."""
    part = min(spared + MORE_PERCENT, 100)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = _first_grams(docs, size, part).repartition(parts, "key").sortWithinPartitions("key")
    counts = _shared_counts(rows).groupBy("node").agg(F.sum("shared").alias("shared"), F.sum("batches").alias("batches"))
    nodes = sets.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    # Of so many shingles a linked set can lack no more than ``spared`` percent of all. One less is asked for,
    # as shingles that only the linked set has can push a common one out of its own first ones.
    needed = F.floor(F.col("n") * part / 100) - F.floor(F.col("n") * spared / 100)
    return nodes.join(counts, "node").where(F.col("shared") >= F.col("batches") * F.greatest(F.lit(1), needed)).select("doc_id")


def _place(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(TABLE_BITS))


def _table_of(doc_ids: DataFrame) -> np.ndarray:
    """A table of TABLE_BITS bits in which the places of the given documents are set."""
    place = _place(F.col("doc_id")) + 1
    rows = doc_ids.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((TABLE_BITS >> 15, 4096), np.uint8)
    for row in rows.collect():
        table[row["page"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def linked(grams: list[np.ndarray], sizes: np.ndarray, prefix: np.ndarray, side: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of the first set of its group, groups being joined by links.

    ``grams`` are the shingles that a set may share, rarest first; ``sizes`` count
    all of a set's. The first ``prefix`` of ``grams`` hold one that any linked set
    has too. Only sets of different ``side`` are compared, or all where it is -1.
    """
    count = len(grams)
    group = np.arange(count)
    held = np.array([len(g) for g in grams])
    offsets = np.append(0, np.cumsum(held))
    _, flat = np.unique(np.concatenate(grams), return_inverse=True)
    histogram = np.bincount(np.repeat(np.arange(count), held) * _HISTOGRAM + flat % _HISTOGRAM, minlength=count * _HISTOGRAM).reshape(count, _HISTOGRAM)
    within = np.arange(len(flat)) - np.repeat(offsets[:-1], held)
    entries = np.flatnonzero(within < np.repeat(prefix, held))
    owner = np.repeat(np.arange(count), held)[entries]
    position = (within + np.repeat(sizes - held, held))[entries]
    order = np.lexsort((sizes[owner], flat[entries]))
    owner, position, key = owner[order], position[order], flat[entries][order]
    begins = np.searchsorted(key, np.arange(flat.max() + 2))
    mark = np.zeros(flat.max() + 1, bool)

    def verify(x: int, others: np.ndarray) -> None:
        lengths = held[others]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(offsets[others] - ends + lengths, lengths)
        common = np.add.reduceat(mark[flat[at]].astype(np.int64), ends - lengths)
        for y in others[(100 + percent) * common >= percent * (sizes[x] + sizes[others])]:
            if group[y] != group[x]:
                low, high = sorted((group[x], group[y]))
                group[group == high] = low

    for x in np.argsort(sizes, kind="stable"):
        own = flat[offsets[x]:offsets[x] + prefix[x]]
        a, b = begins[own], begins[own + 1]
        times = b - a
        at = np.arange(times.sum()) + np.repeat(a - np.cumsum(times) + times, times)
        y = owner[at]
        # Each pair is looked at from its larger set; the length filter.
        fits = (sizes[y] * 100 >= sizes[x] * percent) & ((sizes[y] < sizes[x]) | ((sizes[y] == sizes[x]) & (y < x)))
        fits &= (group[y] != group[x]) & ((side[y] != side[x]) | (side[x] < 0))
        if not fits.any():
            continue
        y, there = y[fits], position[at[fits]]
        here = np.repeat(np.arange(len(own)) + sizes[x] - held[x], times)[fits]
        order = np.argsort(y, kind="stable")
        y, there, here = y[order], there[order], here[order]
        last = np.flatnonzero(np.append(y[1:] != y[:-1], True))
        others, common = y[last], np.diff(last, prepend=-1)
        needed = percent * (sizes[x] + sizes[others])
        # The positional filter: what is common so far, and all that comes after it.
        most = common + np.minimum(sizes[x] - here[last], sizes[others] - there[last]) - 1
        passed = (100 + percent) * most >= needed
        others, common, needed = others[passed], common[passed], needed[passed]
        # The suffix filter: no part of the shingles can have more in common than its smaller side.
        passed = (100 + percent) * np.minimum(histogram[x], histogram[others]).sum(1) >= needed
        others, common = others[passed], common[passed]
        if not len(others):
            continue
        mark[flat[offsets[x]:offsets[x + 1]]] = True
        best = np.lexsort((-common, group[others]))
        heads = np.append(True, np.diff(group[others][best]) != 0)
        verify(x, others[best[heads]])
        rest = others[best[~heads]]
        for k in range(0, len(rest), 256):
            part = rest[k:k + 256]
            part = part[group[part] != group[x]]
            if len(part):
                verify(x, part)
        mark[flat[offsets[x]:offsets[x + 1]]] = False
    return group


def _links(tiles: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that hold together the nodes of each tile: tile, alone, side, node, n, grams, prefix, sorted by tile."""
    def compare(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        node, n, prefix, side = (table[x].to_numpy() for x in ("node", "n", "prefix", "side"))
        grams = table["grams"].chunk(0)
        offsets = grams.offsets.to_numpy()
        values = grams.values.to_numpy()
        group = linked([values[a:b] for a, b in zip(offsets[:-1], offsets[1:])], n, prefix, side, percent)
        return pa.RecordBatch.from_arrays([pa.array(node[group]), pa.array(node)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        held_key, held_alone = None, False
        for batch in batches:
            key, alone = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            begin = 0
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                # Small groups share no prefix shingles, so many of them can be compared in one go.
                full = sum(map(len, held)) + a - begin >= 2000
                if key[a] != held_key and (full or held_alone or alone[a]):
                    if a > begin:
                        held.append(batch.slice(begin, a - begin))
                    if held:
                        yield compare(held)
                    held, begin = [], a
                held_key, held_alone = key[a], bool(alone[a])
            held.append(batch.slice(begin))
        if held:
            yield compare(held)

    return tiles.mapInArrow(run, "a long, b long")


def _members(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """doc_id, n, node and first of every row of ``docs``.

    ``node`` is the text's set of shingles, null without words. ``first`` is the smallest
    doc_id of the set's group, with its node; null if there is none.
    """
    spark = docs.sparkSession
    work_root(spark)
    spared = 100 - percent
    sets = _sets(docs, size).checkpoint()
    places = spark.sparkContext.broadcast(_table_of(_may_link(docs, sets, size, spared)))
    grams = _grams(docs.select("text", _place(F.col("doc_id")).alias("place")), size, places)
    # Copies of a set that slip through count double here, which only changes the order.
    frequency = grams.groupBy("gram").agg(F.count("*").alias("f")).where("f > 1")
    prefix = F.floor(F.col("n") * spared / 100) + 1 - F.col("n") + F.size("grams")
    ordered = grams.join(frequency, "gram").groupBy("node", "n").agg(F.sort_array(F.collect_set(F.struct("f", "gram"))).alias("grams"))
    ordered = ordered.select("node", "n", F.col("grams.gram").alias("grams")).withColumn("prefix", prefix.cast("long")).where("prefix > 0").checkpoint()

    firsts = ordered.select("node", F.explode(F.slice("grams", F.lit(1), F.col("prefix").cast("int"))).alias("gram"))
    hubs = firsts.groupBy("gram").agg(F.min("node").alias("hub"), F.max("node").alias("high")).where("hub < high")
    candidates = components(firsts.join(hubs, "gram").select(F.col("hub").alias("a"), F.col("node").alias("b")))

    weighed = ordered.join(candidates, "node")
    blocks = weighed.groupBy("component").agg(F.ceil(F.sum(F.size("grams")) / TILE_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.hash("node"), F.col("blocks"))
    placed = weighed.join(blocks, "component").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = placed.select(
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("tile"), (F.col("blocks") > 1).alias("alone"),
        # A block's own tile compares all its sets; a tile of two blocks only sets of different blocks.
        F.when(F.col("block") == F.col("other"), F.lit(-1)).otherwise(F.col("block")).cast("long").alias("side"),
        "node", "n", "grams", "prefix")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = _links(tiles.repartition(parts, "tile").sortWithinPartitions("tile"), percent)
    groups = components(links)

    # The smallest id is found for each distinct set, then for each group of sets, and handed back the same way.
    ids = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(groups, "node", "left").select(
        "node", F.coalesce("component", "node").alias("group"), F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "node")).alias("own")).checkpoint()
    firsts = looked_up(ids.select("node", "group"), ids.groupBy("group").agg(F.min("own").alias("first")), "group", "first", "node")
    return looked_up(sets.select("doc_id", "n", "node"), firsts, "node", "first", "doc_id")


def similar_groups(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """The group of every row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links lead to. A-Z count as lower
    case; words are parted by white space. A text with fewer than ``size`` words is
    one shingle; null and blank texts have none, link with nothing, and are groups
    of their own. Repeated rows are copies of each other.
    """
    member = _members(docs, percent, size)
    return member.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each group, one with the smallest doc_id, with all its columns.

    Rows that share an id are told apart by their texts. Rows without an id stay.
    """
    def nodes(texts: pa.Array) -> pa.Array:
        return pa.array([_node(g) if len(g) else None for g in shingle_sets(texts, SHINGLE_WORDS)], pa.int64())

    member = _members(docs, PERCENT, SHINGLE_WORDS).where("doc_id is not null")
    copy = F.coalesce(F.struct("doc_id", "node") > F.col("first"), F.lit(False))
    ids = member.groupBy("doc_id").agg(F.count("*").alias("times"), F.max(copy).alias("copy"))
    ids = ids.where("copy or times > 1").checkpoint()
    kept = docs.join(ids, "doc_id", "left_anti").select(docs["*"])
    repeated = ids.where("times > 1")
    if repeated.isEmpty():
        return kept
    rows = docs.join(repeated, "doc_id", "left_semi").select(
        "doc_id", F.arrow_udf(nodes, "long")("text").alias("node"), F.struct(*[F.col(f"`{x}`") for x in docs.columns]).alias("row"))
    one = rows.join(member.where(F.struct("doc_id", "node") == F.col("first")), ["doc_id", "node"], "left_semi").dropDuplicates(["doc_id", "node"])
    return kept.union(rows.where("node is null").select("row.*")).union(one.select("row.*"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-copy group of every document, by word shingles that overlap by 80 percent or more."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
