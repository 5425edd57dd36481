"""Film-rental analytics on Spark DataFrames.

The package answers the business questions of a chain of film-rental stores
(revenue, demand, lateness, stock, customer value, staff and store performance)
and keeps its tables healthy (typed ingest, constraint audits, change-feed
application, cascading key changes and deletes).  Every job is a lazy Spark
plan over Parquet tables; nothing is pulled through the driver.
"""

from reelmetrics.sources.tables import Tables, as_tables

__all__ = ["Tables", "as_tables"]
