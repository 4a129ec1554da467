"""JSON codecs for record keys, message values and stored aggregates.

Decoding goes through Spark's VARIANT type: ``try_parse_json`` rejects
malformed text and repeated field names, and ``schema_of_variant`` tells a
number from a string, boolean, object or array, which ``from_json`` cannot.
Every decoder returns a struct with the decoded fields, a ``state`` of
``ok``, ``null`` (absent or JSON ``null``: the record is dropped) or ``bad``
(the record is rejected), and an ``error`` text when bad.

Integer fields follow the lenient rules of a Java JSON binder: absent or
``null`` is 0, an integer is itself, integer text such as ``"2"`` is its
number, a fraction is truncated toward zero; other text, booleans, objects,
arrays and values outside INT are errors.

Nearly all records are plain: a short ASCII text as key, and a value that holds
just the two numbers. A pattern reads these; the parser only sees the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\s*\d+\))$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_JSON_SPACE_EDGES = r"^[ \t\n\r]+|[ \t\n\r]+$"
#: JSON text of up to 64 ASCII characters without escapes.
_PLAIN_KEY = r'\A"[ !#-\[\]-~]{0,64}"\z'
_PLAIN_INT = r"[ \t\n\r]*(-?(?:0|[1-9][0-9]{0,8}))(?:\.[0-9]{1,9})?[ \t\n\r]*"
#: A message with both fields in their usual order; a fraction falls away.
_PLAIN_MESSAGE = (
    r'\A[ \t\n\r]*\{[ \t\n\r]*"messageIndex"[ \t\n\r]*:' + _PLAIN_INT
    + r',[ \t\n\r]*"toCompleteAt"[ \t\n\r]*:' + _PLAIN_INT + r"\}[ \t\n\r]*\z"
)


def _text(raw: Column) -> Column:
    """UTF-8 text of raw bytes, or null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(raw.cast("string"))


def _with_parsed(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the parsed JSON value of column ``text``, or null if the text is not exactly one value.

    The parser stops after the first value, so anything behind it would pass. Text that is
    one value, and only such text, parses both as the item of an array and as an object's field."""
    item, field = f"{out}__item", f"{out}__field"
    df = df.withColumns(
        {
            item: F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]"))),
            field: F.try_parse_json(F.concat(F.lit('{"v":'), F.col(text), F.lit("}"))),
        }
    )
    value = F.when(F.col(item).isNotNull(), F.try_variant_get(F.col(field), "$.v", "variant"))
    return df.withColumn(out, value).drop(item, field)


# Decoders work on a DataFrame and add helper columns in separate projections:
# each parse then runs once per row, and the checks that follow read the
# parsed value instead of parsing again.


def with_decoded_key(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out`` = ``struct<value STRING, state STRING, error STRING>``, the
    decoded JSON key bytes of column ``raw``: a string (unescaped) or a number
    (its text as written)."""
    text, plain, t, v, kind = (f"{out}__{name}" for name in ("text", "plain", "t", "v", "kind"))
    df = df.withColumn(text, _text(F.col(raw)))
    df = df.withColumn(plain, F.coalesce(F.col(text).rlike(_PLAIN_KEY), F.lit(False)))
    df = df.withColumn(t, F.when(~F.col(plain), F.col(text)))
    df = _with_parsed(df, t, v)
    df = df.withColumn(kind, F.schema_of_variant(F.col(v)))
    rawc, tc, vc, kc = F.col(raw), F.col(t), F.col(v), F.col(kind)
    scalar = (kc == "STRING") | kc.rlike(_NUMBER_TYPE)
    state = (
        F.when(F.col(plain), "ok")
        .when(rawc.isNull(), "null")
        .when(tc.isNull() | vc.isNull(), "bad")
        .when(F.is_variant_null(vc), "null")
        .when(scalar, "ok")
        .otherwise("bad")
    )
    error = (
        F.when(F.col(plain) | rawc.isNull(), None)
        .when(tc.isNull(), "key: invalid UTF-8")
        .when(vc.isNull(), "key: malformed JSON")
        .when(F.is_variant_null(vc) | scalar, None)
        .otherwise(F.lit("key: not a JSON string or number"))
    )
    value = (
        F.when(F.col(plain), F.substring(text, F.lit(2), F.length(text) - 2))
        .when(kc == "STRING", F.try_variant_get(vc, "$", "string"))
        .when(kc.rlike(_NUMBER_TYPE), F.regexp_replace(tc, _JSON_SPACE_EDGES, ""))
    )
    decoded = F.struct(F.when(state == "ok", value).alias("value"), state.alias("state"), error.alias("error"))
    return df.withColumn(out, decoded).drop(text, plain, t, v, kind)


def _int_value(field: Column) -> Column:
    """INT value of a parsed field under the lenient rules; null if it has none."""
    kind = F.schema_of_variant(field)
    text = F.try_variant_get(field, "$", "string")
    return (
        F.when(field.isNull() | (kind == "VOID"), F.lit(0))
        .when(kind.rlike(_NUMBER_TYPE), F.try_variant_get(field, "$", "int"))
        # Integer text goes through a checked cast so that out-of-range text fails.
        .when((kind == "STRING") & text.rlike(_INTEGER_TEXT), text.try_cast("int"))
    )


def _with_int_field(df: DataFrame, obj: str, name: str, out: str) -> DataFrame:
    """Add ``out`` = ``struct<value INT, ok BOOLEAN>`` for field ``name`` of the
    parsed object in column ``obj`` under the lenient INT rules."""
    f = f"{out}__f"
    df = df.withColumn(f, F.try_variant_get(F.col(obj), f"$.{name}", "variant"))
    df = df.withColumn(f, _int_value(F.col(f)).cast("int"))
    return df.withColumn(out, F.struct(F.col(f).alias("value"), F.col(f).isNotNull().alias("ok"))).drop(f)


def with_decoded_message(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out`` = ``struct<message_index INT, to_complete_at INT, state
    STRING, error STRING>`` decoded from message bytes in column ``raw``
    (``{"messageIndex":i,"toCompleteAt":n}``). Other field names are ignored;
    repeated names make the record malformed."""
    text, index, total, t, v, ints = (f"{out}__{name}" for name in ("text", "index", "total", "t", "v", "ints"))
    df = df.withColumn(text, _text(F.col(raw)))
    df = df.withColumns({name: F.regexp_extract(text, _PLAIN_MESSAGE, k).try_cast("int") for k, name in ((1, index), (2, total))})
    plain = F.col(index).isNotNull()
    df = df.withColumn(t, F.when(~plain, F.col(text)))
    df = _with_parsed(df, t, v)
    fields = F.array(*(F.try_variant_get(F.col(v), f"$.{name}", "variant") for name in ("messageIndex", "toCompleteAt")))
    df = df.withColumn(ints, F.transform(F.when(F.col(v).isNotNull(), fields), _int_value))
    rawc, tc, vc, ic, oc = F.col(raw), F.col(t), F.col(v), F.col(ints)[0], F.col(ints)[1]
    is_object = tc.rlike(r"^[ \t\n\r]*\{")
    state = (
        F.when(plain, "ok")
        .when(rawc.isNull(), "null")
        .when(tc.isNull() | vc.isNull(), "bad")
        .when(F.is_variant_null(vc), "null")
        .when(~is_object | ic.isNull() | oc.isNull(), "bad")
        .otherwise("ok")
    )
    error = (
        F.when(plain | rawc.isNull(), None)
        .when(tc.isNull(), "value: invalid UTF-8")
        .when(vc.isNull(), "value: malformed JSON or repeated field name")
        .when(F.is_variant_null(vc), None)
        .when(~is_object, "value: not a JSON object")
        .when(ic.isNull(), "value: messageIndex is not an INT")
        .when(oc.isNull(), "value: toCompleteAt is not an INT")
    )
    ok = state == "ok"
    decoded = F.struct(
        F.when(plain, F.col(index)).when(ok, ic).alias("message_index"),
        F.when(plain, F.col(total)).when(ok, oc).alias("to_complete_at"),
        state.alias("state"),
        error.alias("error"),
    )
    return df.withColumn(out, decoded).drop(text, index, total, t, v, ints)


def with_decoded_aggregate(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out`` decoded from a stored aggregate
    ``{"completedAt":c,"payload":{"i":"v",...}}`` in column ``raw``.

    ``completedAt`` follows the INT rules; ``payload`` must be an object whose
    names are integer text and whose values are strings, and keeps its stored
    order. ``out`` is ``struct<completed_at INT, entries
    ARRAY<STRUCT<message_index INT, value STRING>>, state STRING, error
    STRING>``; a null value has state ``null`` (a delete).
    """
    t, v, done, pm = f"{out}__t", f"{out}__v", f"{out}__done", f"{out}__pm"
    df = df.withColumn(t, _text(F.col(raw)))
    df = _with_parsed(df, t, v)
    df = _with_int_field(df, v, "completedAt", done)
    # The variant sorts object fields; from_json keeps the stored order, and
    # VARIANT values tell a string from anything else entry by entry. It only
    # runs on text that already parsed without repeated names.
    payload = F.from_json(F.col(t), "payload MAP<STRING,VARIANT>")["payload"]
    df = df.withColumn(pm, F.when(F.col(v).isNotNull(), payload))
    rawc, tc, vc, dc, pc = F.col(raw), F.col(t), F.col(v), F.col(done), F.col(pm)
    is_object = tc.rlike(r"^[ \t\n\r]*\{")
    entry_ok = F.forall(
        F.map_entries(pc),
        lambda e: e["key"].rlike(r"^-?[0-9]+$")
        & e["key"].try_cast("int").isNotNull()
        & (F.schema_of_variant(e["value"]) == "STRING"),
    )
    entries = F.transform(
        F.map_entries(pc),
        lambda e: F.struct(
            e["key"].try_cast("int").alias("message_index"),
            F.try_variant_get(e["value"], "$", "string").alias("value"),
        ),
    )
    state = (
        F.when(rawc.isNull(), "null")
        .when(tc.isNull() | vc.isNull() | F.is_variant_null(vc) | ~is_object, "bad")
        .when(~dc["ok"] | pc.isNull() | ~entry_ok, "bad")
        .otherwise("ok")
    )
    error = (
        F.when(rawc.isNull(), None)
        .when(tc.isNull(), "value: invalid UTF-8")
        .when(vc.isNull(), "value: malformed JSON or repeated field name")
        .when(F.is_variant_null(vc) | ~is_object, "value: not a JSON object")
        .when(~dc["ok"], "value: completedAt is not an INT")
        .when(pc.isNull(), "value: payload is not an object")
        .when(~entry_ok, "value: payload entry is not an integer name with a string value")
    )
    ok = state == "ok"
    decoded = F.struct(
        F.when(ok, dc["value"]).alias("completed_at"),
        F.when(ok, entries).alias("entries"),
        state.alias("state"),
        error.alias("error"),
    )
    return df.withColumn(out, decoded).drop(t, v, done, pm)


def encode_key(key: Column) -> Column:
    """The key as a JSON string literal with standard escapes (quotes included)."""
    return F.to_json(key.cast("variant"))


def encode_message_value(message_index: Column, to_complete_at: Column) -> Column:
    """``{"messageIndex":i,"toCompleteAt":n}`` without spaces."""
    return F.to_json(
        F.struct(message_index.cast("int").alias("messageIndex"), to_complete_at.cast("int").alias("toCompleteAt"))
    )


def encode_aggregate_value(completed_at: Column, payload_json: Column) -> Column:
    """``{"completedAt":c,"payload":P}`` without spaces, P being payload JSON text."""
    return F.concat(
        F.lit('{"completedAt":'), completed_at.cast("int").cast("string"), F.lit(',"payload":'), payload_json, F.lit("}")
    )
