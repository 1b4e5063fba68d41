"""Complete jobs: each takes ``(spark, tables_dir)`` and returns its result DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(``feedback``, ``messages``, ``offset_commits``, ``vocab``, ``weights``).
Jobs that write (published messages, saved models, stream sinks) put their
output in a fresh folder inside the session's ``spark.checkpoint.dir``.
"""
