"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``:
``tick_messages`` (stored copy of the message log), ``tick_lines`` and
``bar_lines`` (inventories of landed text files, one row per line),
``price_moves`` (returns) and ``assets`` (the asset list). Jobs that write
(sinks, tables, checkpoints) do so in fresh folders under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
