"""Benchmark decontamination: verbatim benchmark passages in training documents.

Each batch of documents is a shard with a suffix array of its own, over the runs
of words that benchmark items also use. Every suffix of every item is looked up
in it by binary search for its first ``window`` words. Neighbouring finds on the
same alignment add up to the longest verbatim match and its place.

Benchmarks are small beside a corpus, but not assumed to be: tasks prepare them in
blocks of about ``BLOCK_CHARS`` characters. Spark keeps the blocks on disk, and a
batch is passed over once for each, so memory holds two of them at most.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from landledger.llm.text_arrays import byte_classes, text_pieces, words

#: Words are runs of digits, letters a-z and anything outside ASCII.
WORD_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
WINDOW = 10
BLOCK_CHARS = 20_000_000
#: So many windows of a block are looked up at once.
LOOKUP_ROWS = 200_000

_MATCH = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("longest", pa.int64()), ("longest_at", pa.int64()), ("longest_item", pa.string())])
MATCH_TYPE = ("struct<n_words: bigint, n_hit: bigint, items: array<string>, "
              "longest: bigint, longest_at: bigint, longest_item: string>")


@dataclass
class ItemBlock:
    """Benchmark items as word numbers, one after another, and the place, width and item of each window."""

    vocabulary: np.ndarray
    ids: list[str | None]
    numbers: np.ndarray
    place: np.ndarray
    width: np.ndarray
    item: np.ndarray


def item_block(ids: list[str | None], texts: pa.Array, window: int) -> ItemBlock | None:
    """Numbers the words of the given items; None if they have no words."""
    classes = byte_classes(WORD_SEPARATORS)
    hashes, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, offsets in text_pieces(texts):
        found, first = words(data, offsets, classes)
        hashes.append(found)
        lengths.append(np.diff(first))
    found, length = np.concatenate(hashes), np.concatenate(lengths)
    if not len(found):
        return None
    vocabulary, numbers = np.unique(found, return_inverse=True)
    width = np.minimum(length, window)
    windows = np.where(length > 0, length - width + 1, 0)
    item = np.repeat(np.arange(len(length)), windows)
    place = np.arange(len(item)) + np.repeat(np.cumsum(length) - length - np.cumsum(windows) + windows, windows)
    numbers = np.append(numbers + 1, np.zeros(window, np.int64))
    return ItemBlock(vocabulary, ids, *(x.astype(np.int32) for x in (numbers, place, width[item], item)))


def item_blocks(spark: SparkSession, benchmark: DataFrame, window: int, block_chars: int) -> list[Broadcast]:
    """The benchmark's distinct items in blocks. Tasks build them; the driver hands on one at a time."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            items = pa.Table.from_batches(rows).combine_chunks()
            if block := item_block(items["item_id"].to_pylist(), pa.concat_arrays(items["text"].chunks), window):
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], ["block"])

    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct().repartition(int(chars // block_chars) + 1)
    built = items.sortWithinPartitions("item_id", "text").mapInArrow(build, "block binary")
    return [spark.sparkContext.broadcast(pickle.loads(row["block"])) for row in built.toLocalIterator()]


def loaded(blocks: list[Broadcast]) -> Iterator[ItemBlock]:
    """Reads one block after another from disk; ``value`` would keep them all in memory."""
    for block in blocks:
        path = getattr(block, "_path", None)  # not set where Spark encrypts its files
        yield block.load_from_path(path) if path else block.value


def _suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of the ``depth`` words from there on."""
    rank, width = text.astype(np.int64), 1
    while width < depth:
        later = np.zeros_like(rank)
        later[:-width] = rank[width:]
        rank = np.unique(rank * (rank.max() + 1) + later, return_inverse=True)[1]
        width *= 2
    return np.argsort(rank, kind="stable")


def _bound(text: np.ndarray, order: np.ndarray, queries: np.ndarray, width: np.ndarray, after: bool) -> np.ndarray:
    """By binary search, each query's first place in ``order``, or the first place after it."""
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order))
    column = np.arange(queries.shape[1])
    used = column < width[:, None]
    while (open_ := low < high).any():
        middle = (low + high) // 2
        here = text[order[np.minimum(middle, len(order) - 1)][:, None] + column]
        differs = (here != queries) & used
        at = differs.argmax(1)
        row = np.arange(len(queries))
        less = np.where(differs[row, at], here[row, at] < queries[row, at], after)
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


def find_windows(found: np.ndarray, first: np.ndarray, block: ItemBlock) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences of the block's windows: word positions in the shard, and query rows."""
    at = np.minimum(np.searchsorted(block.vocabulary, found), len(block.vocabulary) - 1)
    numbers = np.where(block.vocabulary[at] == found, at + 1, 0)
    depth, shortest = int(block.width.max()), int(block.width.min())
    known = np.append(numbers != 0, False)
    starts = np.flatnonzero(known[:-1] & np.insert(~known[:-1], 0, True)[:-1] | np.isin(np.arange(len(numbers)), first) & known[:-1])
    gaps = np.append(np.flatnonzero(~known), len(numbers))
    ends = np.minimum(gaps[np.searchsorted(gaps, starts)], np.append(first, len(numbers))[np.searchsorted(first, starts, "right")])
    starts, ends = starts[ends - starts >= shortest], ends[ends - starts >= shortest]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sizes = ends - starts + 1  # with a zero after each run
    offsets = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes)
    text = np.append(numbers, 0)[np.minimum(place, len(numbers))]
    text[offsets + sizes - 1] = 0
    text = np.append(text, np.zeros(depth, text.dtype))
    order = _suffix_array(text, depth)
    order = order[order < len(place)]
    places, rows = [], []
    for begin in range(0, len(block.place), LOOKUP_ROWS):
        width = block.width[begin:begin + LOOKUP_ROWS]
        queries = block.numbers[block.place[begin:begin + LOOKUP_ROWS, None] + np.arange(depth)]
        low = _bound(text, order, queries, width, after=False)
        count = _bound(text, order, queries, width, after=True) - low
        query = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
        places.append(place[order[low[query] + within]])
        rows.append(query + begin)
    return np.concatenate(places), np.concatenate(rows)


def _shard_matches(found: np.ndarray, first: np.ndarray, blocks: Iterable[ItemBlock]) -> list[dict]:
    texts = len(first) - 1
    cover = np.zeros(len(found) + 1, np.int64)
    items: list[set] = [set() for _ in range(texts)]
    longest: list[tuple] = [(0, None, None)] * texts
    for block in blocks:
        at, query = find_windows(found, first[:-1], block)
        if not len(at):
            continue
        width, item = block.width[query], block.item[query]
        np.add.at(cover, at, 1)
        np.add.at(cover, at + width, -1)
        shift = at - block.place[query]
        order = np.lexsort((at, shift, item))
        at, item, shift, width = at[order], item[order], shift[order], width[order]
        text = np.searchsorted(first, at, "right") - 1
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (text[1:] != text[:-1])
        heads = np.flatnonzero(new)
        size = np.diff(np.append(heads, len(at))) - 1 + width[heads]
        for doc, begin, length, k in zip(text[heads].tolist(), at[heads].tolist(), size.tolist(), item[heads].tolist()):
            items[doc].add(block.ids[k])
            if length > longest[doc][0]:
                longest[doc] = (length, begin - int(first[doc]), block.ids[k])
    hit = np.append(0, np.cumsum(np.cumsum(cover[:-1]) > 0))
    return [{"n_words": int(first[k + 1] - first[k]), "n_hit": int(hit[first[k + 1]] - hit[first[k]]),
             "items": sorted(x for x in items[k] if x is not None),
             "longest": longest[k][0], "longest_at": longest[k][1], "longest_item": longest[k][2]} for k in range(texts)]


def matches(spark: SparkSession, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS):
    """A function of a text column giving its verbatim matches with the benchmark items.

    ``benchmark`` has item_id and text. The result has n_words, n_hit (words inside
    a window that the text shares with an item), items (ids of those items, sorted),
    and the longest match: its words, its first word's place, and its item.

    An item with fewer than ``window`` words counts as one window; items without
    words and null texts match nothing. An item without an id still marks words as
    hit. Repeated items count once. An empty benchmark gives no hits.
    """
    blocks = item_blocks(spark, benchmark, window, block_chars)

    def match(texts: pa.Array) -> pa.Array:
        classes = byte_classes(WORD_SEPARATORS)
        out: list[dict] = []
        for _, data, offsets in text_pieces(texts):
            out += _shard_matches(*words(data, offsets, classes), loaded(blocks))
        return pa.array(out, _MATCH)

    return F.arrow_udf(match, MATCH_TYPE)


def decontaminate(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window with any benchmark item, with all their columns.

    Null and empty texts share nothing and stay; so do repeated clean documents.
    """
    match = matches(spark, benchmark, window)
    return docs.where(match(docs["text"])["n_hit"] == 0)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how much of it repeats benchmark items word for word, and which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    match = matches(spark, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = docs.select("doc_id", match("text").alias("m"))
    return found.select(
        "doc_id", "m.n_words", "m.n_hit", F.size("m.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("m.items", ","), 256).alias("items_sha256"), (F.col("m.n_hit") > 0).alias("contaminated"),
        "m.longest", "m.longest_at", "m.longest_item")
