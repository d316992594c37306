"""shoplake: replication, enrichment, sales reports and table upkeep for online-shop event data on Spark.

The library is a set of functions from DataFrames to DataFrames, with reads and writes at the edges:

* ``sources``    - typed table reads, the CSV/ORC lake, JDBC databases and message topics.
* ``functions``  - column expressions: period labels and the JSON message codec.
* ``operators``  - enrichment joins, reports, incremental extraction, key assignment, table maintenance.
* ``plans``      - stored reports kept current by folding changes, and multi-step replication jobs.
* ``streaming``  - Structured Streaming ingest of change topics into a database and a lake.
* ``jobs``       - ready-made jobs of ``(spark, data_dir)`` that read the shop tables and run one task each.
"""

__all__ = ["schemas", "session"]
