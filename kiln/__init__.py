"""kiln: Spark DataFrame jobs that turn messy film sources into clean tables.

The package has five layers:

* ``kiln.functions``  column expressions: money, date, duration and id parsing, casts.
* ``kiln.sources``    readers for JSON records, CSV and Parquet, and the table sinks.
* ``kiln.operators``  table operators: record filtering and key merging, cleaning,
  reconciliation and profiling.
* ``kiln.plans``      the film pipeline and its reports, composed from the operators.
* ``kiln.streaming``  Structured Streaming versions of the loads and aggregates.

Every operator takes and returns a DataFrame, so they chain with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
