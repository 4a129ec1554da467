"""Column expressions and small helpers that the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partgather.session import scratch_path


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged; null becomes empty.

    ``lower`` does the same on pure ASCII and is much faster, so ``translate``
    only sees texts with wider characters.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def without(docs: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in the single column of ``dropped`` (null matches null)."""
    gone = dropped.toDF("_dropped_id")
    return docs.join(gone, docs[id_col].eqNullSafe(gone["_dropped_id"]), "left_anti")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, compressed, to the session's shared folder and read back from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
