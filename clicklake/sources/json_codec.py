"""JSON event messages: decoding queue bodies and encoding events back.

Decoding is permissive per field: a value of the wrong JSON type nulls only that
field, unknown fields are ignored and names match exactly.  A body that is not
one JSON object (broken, empty, an array, several objects, or an object with text
after it) decodes to 22 nulls and is kept verbatim in ``corrupt_record``, so nothing
is silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from clicklake.schemas import EVENT_COLUMNS, EVENT_FIELDS, EVENT_SCHEMA

_PARSE_SCHEMA = StructType(list(EVENT_SCHEMA.fields) + [StructField("_malformed", StringType(), True)])
_STRICT = {"allowSingleQuotes": "false"}
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed", **_STRICT}


def _finite(c: Column) -> Column:
    # JSON numbers are always finite; NaN or Infinity can only come from quoted text.
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_object(text: Column) -> Column:
    """True for text that is exactly one JSON object: the parser reads it, and nothing follows it.

    The parser stops after the first value, so the text is also read within an array and within an
    object.  Text after the first value would have to close both of them to go unnoticed.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    within = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))) == 1
    return F.coalesce(alone & within & F.from_json(text, "map<string,string>", _STRICT).isNotNull(), F.lit(False))


def decode(messages: DataFrame, body: str = "body", keep: tuple[str, ...] = ("msg_seq",)) -> DataFrame:
    """The ``keep`` columns, the 22 event fields and ``corrupt_record`` decoded from JSON column ``body``.

    Each body is parsed once into a struct in one projection and the fields are
    read from it in the next, so the parse is not repeated per field.
    """
    text = F.col(body)
    parsed = messages.select(
        *[F.col(k) for k in keep],
        F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_event"),
        is_object(text).alias("_is_object"),
        text.alias("_body"),
    )
    cols = []
    for name, dtype in EVENT_FIELDS:
        value = F.col(f"_event.{name}")
        if isinstance(dtype, DoubleType):
            value = _finite(value)
        cols.append(F.when(F.col("_is_object"), value).alias(name))
    corrupt = F.when(~F.col("_is_object") | F.col("_body").isNull(), F.col("_body")).alias("corrupt_record")
    return parsed.select(*[F.col(k) for k in keep], *cols, corrupt)


def decode_messages(messages: DataFrame, body: str = "body", keep: tuple[str, ...] = ("msg_seq",)) -> DataFrame:
    """Decode each message body into one typed event row, carrying the ``keep`` columns."""
    return decode(messages, body, keep)


def encode_events(events: DataFrame) -> DataFrame:
    """One JSON object per event with all 22 fields; nulls are written out, never omitted."""
    return events.select(
        F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), {"ignoreNullFields": "false"}).alias("value")
    )


def write_messages(events: DataFrame, path: str) -> None:
    """Write events as JSON lines, one message per line (appending to ``path``)."""
    encode_events(events).write.mode("append").text(path)
