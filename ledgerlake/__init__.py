"""ledgerlake: a brokerage change-capture warehouse built on Spark DataFrames.

Layers:

* ``sources``   - readers for the raw (bronze) tables, broker messages, change
  envelopes and downloaded quote bars, plus the table and message writers.
* ``functions`` - column expressions: exact decimal parsing and rounding, time
  parsing and formatting, JSON field typing.
* ``operators`` - reusable DataFrame operators: keep-first / keep-latest per
  key, scalable global rank, the weighted-average-cost position fold, bucketed
  upserts and approximate aggregates.
* ``plans``     - the warehouse itself: silver cleaning, gold marts, data
  quality checks, audits, merges and the refresh runs.
* ``streaming`` - Structured Streaming ingest of broker topics into bronze and
  live position keeping.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
