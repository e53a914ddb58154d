"""heatwave: Spark-native jobs for a city-temperature reading service.

The library turns raw wire lines (``timestamp,city,temperature``), CSV and
text drops, and a Parquet archive of readings into analytics tables: parsed
and validated readings, newer-wins upserts with a sticky hot-reading cascade,
sliding event-time window counts, last-value state, word counts and CSV/SQL
reports.  Every job is a DataFrame plan, so batch and Structured Streaming
share the same operators.

Sub-packages:

* ``functions`` - column expressions (wire records, tokens, CSV fields).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``sources``   - readers for table folders, file drops and streams.
* ``plans``     - named queries over a folder of tables.
* ``streaming`` - micro-batch jobs: merges into keyed tables, state, archives.
"""

__all__ = ["session"]
