"""Query plans: catalog, fact builders, reports, checks and ensemble views.

Each public query is a function ``(spark, source) -> DataFrame``; ``source`` is
a folder of input parquet tables or a :class:`landledger.Tables` bundle.
"""
