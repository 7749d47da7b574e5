"""Batch jobs. Each takes a SparkSession and a ``source`` folder of tables, and returns its report as a DataFrame.

Jobs never modify their source. Updated tables are written to ``target``, or to a new folder under
``spark.checkpoint.dir`` if none is given. Reruns with the same target are idempotent: they write only the missing
outputs. Side outputs follow the same naming convention in every job:

``worker_log``, ``job_log``
    audit entries to append to the history tables.
``outbox``
    messages to append to the queue.
``<table>_added``
    rows appended to a table. List the target before the source to read both as a single table.
``<table>_changed``
    registry rows changed or deleted by a stream. They are read in the same way.
``rejected``
    rejected input rows, with a ``reason``.

The ``sql`` folder holds a DuckDB reference query for each job. The tests check each job's output against it.
"""
