"""tillflow: retail sell-out intake on Spark.

Stores' ERP systems deliver sales as JSON; tillflow lands those deliveries,
checks them against declared sale, product and stock contracts, and appends
only the rows newer than those a target already holds.  Around that load it
offers the reports a sell-out team runs on the same data: deduplicated
current sales, store and category rollups, stock reconciliation, registry
views of the client documents, approximate summaries and streaming variants
of the load.

Every operator is a function from DataFrames to a DataFrame, built from
Spark SQL expressions so that Catalyst can push filters into scans, prune
columns and plan shuffles.  Side effects (writes, publishes) live in
:mod:`tillflow.sinks` and in the loaders of :mod:`tillflow.operators.incremental`.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
