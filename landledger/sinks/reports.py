"""Per-run report writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def csv_field(c: Column) -> Column:
    """Quote a CSV field when it holds a comma, quote or line break; null is empty."""
    s = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(s.rlike('[",\\r\\n]'), quoted).otherwise(s), F.lit(""))


def write_run_text(lines: DataFrame, out: str, runs: DataFrame | None = None, empty: str = "") -> None:
    """Write (run_id, k, value) lines as one text file per run, in k order.

    Those of ``runs`` (run_id) without lines get the text ``empty``, which also
    replaces what an earlier job wrote for them. Other runs keep their files.
    """
    if runs is not None:
        bare = runs.select("run_id").join(lines.select("run_id").distinct(), "run_id", "left_anti")
        lines = lines.unionByName(bare.select(
            "run_id", F.lit(None).cast(lines.schema["k"].dataType).alias("k"), F.lit(empty).alias("value")))
    # A file takes longer to create than its few lines to write, so the runs are dealt to all
    # cores; without a number, adaptive execution would leave such small data to one task.
    tasks = lines.sparkSession.sparkContext.defaultParallelism
    (lines.repartition(tasks, "run_id").sortWithinPartitions("run_id", "k")
     .select("run_id", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").text(out))


def wide_lines(df: DataFrame, index: Sequence[str], pivot: str, value: str,
               last: Sequence[str] = ()) -> DataFrame:
    """CSV lines of a per-run wide table: a header, then one line per index value.

    Columns are the run's own pivot members in sorted order, with ``last``
    members (when present) at the end; absent cells are empty.
    """
    members = df.groupBy("run_id").agg(F.collect_set(pivot).alias("m"))
    tail = F.array(*[F.lit(x) for x in last]) if last else F.array().cast("array<string>")
    order = F.concat(F.array_sort(F.array_except("m", tail)),
                     F.filter(tail, lambda x: F.array_contains(F.col("m"), x)))
    members = members.select("run_id", order.alias("m"))
    entries = F.collect_list(F.struct(pivot, value))
    keys = F.collect_list(pivot)
    # A wide table has one cell per (row, column): a repeated key is an error,
    # never silently merged.
    cells = F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.map_from_entries(entries)) \
        .otherwise(F.raise_error(F.lit(f"repeated {pivot} in a row of a wide report")))
    rows = (df.groupBy("run_id", *index).agg(cells.alias("cells"))
            .join(members, "run_id"))
    body = F.concat_ws(",", *[csv_field(F.col(c)) for c in index],
                       F.transform("m", lambda m: csv_field(F.element_at("cells", m))))
    sort_key = F.to_json(F.struct(*[F.col(c) for c in index]))
    head = members.select("run_id", F.lit(0).alias("k0"), F.lit("").alias("k1"),
                          F.concat_ws(",", *[F.lit(c) for c in index],
                                      F.transform("m", csv_field)).alias("value"))
    lines = rows.select("run_id", F.lit(1).alias("k0"), sort_key.alias("k1"), body.alias("value"))
    return head.unionByName(lines).select("run_id", F.struct("k0", "k1").alias("k"), "value")


def write_wide_csv(df: DataFrame, out: str, index: Sequence[str], pivot: str, value: str,
                   last: Sequence[str] = (), runs: DataFrame | None = None) -> None:
    """A wide CSV per run; those of ``runs`` without rows get a header only."""
    write_run_text(wide_lines(df, index, pivot, value, last), out, runs, ",".join(index))


def write_long_csv(df: DataFrame, out: str, columns: Sequence[str], order: Sequence[str],
                   runs: DataFrame | None = None) -> None:
    """A headed CSV per run with the given columns, ordered by ``order``; see ``write_wide_csv``."""
    head = df.select("run_id").distinct().select(
        "run_id", F.struct(F.lit(0).alias("k0"), F.lit("").alias("k1")).alias("k"),
        F.lit(",".join(columns)).alias("value"))
    body = df.select("run_id",
                     F.struct(F.lit(1).alias("k0"),
                              F.to_json(F.struct(*order)).alias("k1")).alias("k"),
                     F.concat_ws(",", *[csv_field(F.col(c)) for c in columns]).alias("value"))
    write_run_text(head.unionByName(body), out, runs, ",".join(columns))


def write_nested_json(df: DataFrame, out: str, runs: DataFrame | None = None) -> None:
    """One JSON array per run: [{name: source, data: [{name, value}]}] by source.

    Those of ``runs`` without rows get an empty array.
    """
    doc = (df.groupBy("run_id")
           .agg(F.array_sort(F.collect_list(
               F.struct(F.col("source").alias("name"), F.col("data")))).alias("doc")))
    lines = doc.select("run_id", F.lit(0).alias("k"),
                       F.to_json("doc", {"ignoreNullFields": "false"}).alias("value"))
    write_run_text(lines, out, runs, "[]")


def write_heatmap_html(df: DataFrame, out: str, runs: DataFrame | None = None) -> None:
    """An HTML table per run: rows and columns in file order, cells shaded by intensity.

    Those of ``runs`` without rows get an empty table.
    """
    esc = lambda c: F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")),
                                        F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
    td = F.format_string('<td style="background-color: rgba(255, 0, 0, %.3f)">%s</td>',
                         F.col("intensity"), esc(F.col("label")))
    rows = (df.groupBy("run_id", "from_pos", "from_land_use")
            .agg(F.array_sort(F.collect_list(F.struct("to_pos", td.alias("td")))).alias("c"))
            .select("run_id", "from_pos",
                    F.concat(F.lit("<tr><th>"), esc(F.col("from_land_use")), F.lit("</th>"),
                             F.array_join(F.transform("c", lambda x: x["td"]), ""),
                             F.lit("</tr>")).alias("tr")))
    heads = (df.select("run_id", "to_pos", "to_land_use").distinct()
             .groupBy("run_id")
             .agg(F.array_sort(F.collect_list(F.struct("to_pos", "to_land_use"))).alias("h"))
             .select("run_id", F.concat(
                 F.lit("<tr><th></th>"),
                 F.array_join(F.transform("h", lambda x: F.concat(
                     F.lit("<th>"), esc(x["to_land_use"]), F.lit("</th>"))), ""),
                 F.lit("</tr>")).alias("tr")))
    lines = (heads.select("run_id", F.lit(-1).alias("k"), "tr")
             .unionByName(rows.select("run_id", F.col("from_pos").alias("k"), "tr")))
    table = (lines.groupBy("run_id")
             .agg(F.array_sort(F.collect_list(F.struct("k", "tr"))).alias("t"))
             .select("run_id", F.lit(0).alias("k"),
                     F.concat(F.lit("<table>"), F.array_join(F.transform("t", lambda x: x["tr"]), ""),
                              F.lit("</table>")).alias("value")))
    write_run_text(table, out, runs, "<table></table>")
