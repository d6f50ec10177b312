"""landledger: Spark reporting for multi-year land-use scenario runs.

The library catalogs the output trees of many model runs, reads their cross-tab
and flat outputs as long fact tables, applies roll-ups and weighted
allocations, and produces chart-ready report tables for production, money,
land area, greenhouse-gas emissions and water, for every run in one job.

Every query is a function ``(spark, source) -> DataFrame`` where ``source`` is
either a folder holding the input tables as parquet or a :class:`Tables`
bundle built by the caller.
"""

from landledger.sources.tables import Tables

__all__ = ["Tables"]
