"""Connected components of a graph that is kept as a table of edges, and joins that no large group slows down."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from landledger.session import work_root


def components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (a, b): node, component (its smallest node).

    Each round ties all neighbours of a node to the smallest of them, first the
    larger ones, then the smaller ones, until every component is a star. No node's
    neighbours are gathered, the number of edges doesn't grow, and each round is
    written to the checkpoint folder.
    """
    work_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))


#: A key that holds more than this part of all rows is looked up by broadcast: there are fewer than 1000 of them.
COMMON_KEY = 0.001


def looked_up(rows: DataFrame, values: DataFrame, key: str, value: str, spread_by: str) -> DataFrame:
    """``rows`` with the ``value`` that ``values`` (one row for each key) has for their ``key``; null if it has none.

    Rows of common keys, and those without a key, are spread by ``spread_by``, so
    that no task gets them all. ``rows`` should be written down, since it is read twice.
    """
    common = rows.groupBy(key).count().where(F.col("count") > rows.count() * COMMON_KEY)
    common = values.join(F.broadcast(common), key, "left_semi").select(F.col(key).alias("_common"), F.col(value).alias("_known"))
    others = values.select(F.col(key).alias("_other"), F.col(value).alias("_value"))
    marked = rows.join(F.broadcast(common), F.col(key) == F.col("_common"), "left")
    spread = F.when(F.col("_common").isNull(), F.col(key))
    marked = marked.withColumn("_spread", F.coalesce(spread, F.xxhash64(spread_by)))
    found = F.when(F.col("_common").isNotNull(), F.col("_known")).otherwise(F.col("_value"))
    return marked.join(others, F.col("_spread") == F.col("_other"), "left").select(
        *rows.columns, F.when(F.col(key).isNotNull(), found).alias(value))
