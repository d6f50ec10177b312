"""Cross-tab cells of selected files, with their stored margins found by position.

A cross-tab's last row holds column totals and its last column row totals.
Where they stand comes from the stored index of file shapes, so a query reads
the cells once. The file selection joins the index and then meets the cells;
the cells themselves stay put. No step groups a whole run, so the one long run
that holds a large share of all cells spreads over many tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger import config
from landledger.plans.catalog import file_selection
from landledger.sources.shapes import file_shape, stored_shapes
from landledger.sources.tables import Tables, is_small


def shapes_of(t: Tables) -> DataFrame:
    """last_row and last_col of every cross-tab: from the index of a stored table, else from the cells given."""
    def build():
        stored = t.path_of("matrix_cells")
        return stored_shapes(t.spark, stored) if stored else file_shape(t.matrix_cells)
    return t.memo("file_shapes", build)


def cells_of(t: Tables, files: DataFrame) -> DataFrame:
    """Cells of the given files with the files' columns and margin positions.

    ``files`` holds file_id and any descriptive columns (not run_id, which the
    cells carry). Adds ``last_row`` and ``last_col``.
    """
    selection = files.drop("run_id")
    shapes, cells = shapes_of(t), t.matrix_cells
    shaped = file_selection(t, selection).join(shapes, "file_id")
    # One row per selected file. The estimate is that of the whole listing, so a large one is counted.
    if (is_small(selection, config.MAX_BROADCAST_SELECTION_BYTES)
            or selection.count() <= config.MAX_BROADCAST_SELECTION_ROWS):
        shaped = F.broadcast(shaped)
    # Cells from the store are partitioned by columns that the shapes name as well.
    partitions = [c for c in shapes.columns if c != "file_id" and c in cells.columns]
    return cells.join(shaped, ["file_id", *partitions]).drop(*partitions)


def is_body(last_col: bool = True):
    """Predicate for body cells: not in the last row nor, by default, the last column."""
    cond = F.col("row_no") < F.col("last_row")
    if last_col:
        cond = cond & (F.col("col_no") < F.col("last_col"))
    return cond


def body_cells(t: Tables, files: DataFrame) -> DataFrame:
    return cells_of(t, files).filter(is_body())


def header_at(i: int):
    """The i-th header line (0-based) of a cell, null when the header is shorter."""
    return F.get(F.col("header"), i)
