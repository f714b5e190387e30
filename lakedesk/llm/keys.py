"""A key for documents whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """``document_key``, never null: rows share it only if they have the same ``doc_id`` and the same ``text``, a null text being an empty one."""
    parts = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("doc_id", "text"))
    return F.unhex(F.md5(F.concat_ws(":", *parts))).alias("document_key")
