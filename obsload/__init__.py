"""obsload: load weekly feeds of coronal mass ejection (CME) analyses into a clean,
batch-partitioned target table with Spark.

The package is a set of composable ``DataFrame -> DataFrame`` operators
(``obsload.operators``), column functions (``obsload.functions``), readers for the
landed tables, the feed API and landed JSON files (``obsload.sources``), writers for
the partitioned target and JDBC (``obsload.sinks``), whole jobs (``obsload.plans``)
and Structured Streaming jobs (``obsload.streaming``).  ``obsload.jobs`` exposes
every job as a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
