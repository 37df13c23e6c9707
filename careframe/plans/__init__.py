"""Batch jobs, grouped by subject area.

A job is a function of ``(spark, source)`` that reads the extracts at ``source`` and returns a
DataFrame. Jobs that write tables also take ``output``, which defaults to a new scratch
directory. The ``.sql`` file next to a job computes the same result in plain DuckDB SQL, as an
independent reference implementation that the tests compare the job against.
"""
