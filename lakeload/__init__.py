"""Spec-driven migration of relational tables into a text data lake, on Spark.

The package extracts tables or query results over JDBC (in parallel key
ranges), cleans and renders them as comma-delimited text snapshots, registers
those snapshots as external tables, and checks the copies: keys, constraints,
counts, checksums and row-level reconciliation.  Around that core it offers
the batch and streaming jobs a lake team runs over the migrated retail data:
change-feed merges, import-log monitoring and sales analytics.
"""

__all__ = ["spec", "functions", "sources", "operators", "plans", "streaming"]
