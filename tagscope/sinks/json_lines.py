"""JSON-lines output: one document text per line."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_lines(docs: DataFrame, path: str, doc_col: str = "doc", compression: str | None = None) -> None:
    """Writes the ``doc_col`` texts one per line into text files under
    ``path``, replacing the folder's contents."""
    w = docs.select(doc_col).write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.text(path)
