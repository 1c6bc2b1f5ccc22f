"""End-to-end jobs.  Each job function takes ``(spark, root, ...)`` where
``root`` is the folder holding the input tables as ``<name>.parquet``, and
returns a lazy DataFrame; optional ``output`` arguments also write it."""
