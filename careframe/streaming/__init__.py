"""Streaming jobs that incrementally update a table from Parquet files or catalog tables.

Each job processes any new files and returns its output table. When rerun with the same
``output``, it resumes from its checkpoint without losing or duplicating rows. With a trigger
``interval`` such as ``"1 minute"``, it runs continuously.

Claims and corrections can arrive years late and must still be processed. Jobs that evict state
using a watermark therefore persist the history they need in partitioned tables, so late data is
never dropped.
"""
