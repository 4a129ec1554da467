"""Rendering of a key's parts as the payload JSON text.

A payload is an ordered list of (part number, arrival time) entries. It is
kept as ``ARRAY<STRUCT<message_index INT, arrival_ms BIGINT>>`` while Spark
works on it and rendered as ``{"i":"ms",...}`` (no spaces, insertion order)
only at the end, because maps cannot be compared, deduplicated or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_parts(entries: Column) -> Column:
    """Sort ``ARRAY<STRUCT<first_seq, message_index, arrival_ms>>`` by first
    arrival and drop the ordering field."""
    return F.transform(
        F.array_sort(entries),
        lambda e: F.struct(e["message_index"].alias("message_index"), e["arrival_ms"].alias("arrival_ms")),
    )


def render_payload(parts: Column, value_field: str = "arrival_ms") -> Column:
    """``{"i":"v",...}`` text for an array of structs holding ``message_index``
    and a value field, in array order. Null when ``parts`` is null."""
    body = F.array_join(
        F.transform(
            parts,
            lambda p: F.concat(
                F.lit('"'), p["message_index"].cast("string"), F.lit('":"'), p[value_field].cast("string"), F.lit('"')
            ),
        ),
        ",",
    )
    return F.when(parts.isNotNull(), F.concat(F.lit("{"), body, F.lit("}")))
