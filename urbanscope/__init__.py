"""Place analytics on Spark: venue cleaning, catalogue ingest, spatial joins,
opening-hours parsing, incremental station averages and popularity models.

Every operator is a ``DataFrame -> DataFrame`` function; jobs in
:mod:`urbanscope.plans` read the input tables from a folder and compose them.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "models"]
