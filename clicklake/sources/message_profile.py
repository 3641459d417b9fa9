"""Which fields and value types producers really send, including those the event schema does not know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.schemas import EVENT_COLUMNS
from clicklake.sources.json_codec import is_object

#: JSON types by the beginning of the type that Spark finds in a variant.
_TYPES = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def json_type(value: Column, text: Column) -> Column:
    """``string``, ``integer``, ``number``, ``boolean``, ``object``, ``array`` or ``null`` for a variant value.

    ``text`` is the value as text; it tells very large whole numbers from others, which variants do not.
    """
    found = F.schema_of_variant(value)
    named = F.when(found.rlike(r"^(DOUBLE|DECIMAL\(\d+,0\))$") & text.rlike(r"^-?\d+$"), "integer")
    for beginning, name in _TYPES.items():
        named = named.when(found.startswith(beginning), name)
    return named.otherwise("number")


def field_profile(messages: DataFrame) -> DataFrame:
    """Per top-level field and value type: messages that have it, and the first and last delivery.

    Of a name repeated within one body the last value counts.  Bodies that are not one JSON object
    share a row with null field and type.
    """
    parsed = messages.select(
        "delivered_at", is_object(F.col("body")).alias("whole"), F.from_json("body", "map<string,string>").alias("texts"),
        F.map_entries(F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>")).alias("fields"))
    typed = F.transform("fields", lambda field: F.struct(
        field["key"].alias("field_name"), json_type(field["value"], F.col("texts")[field["key"]]).alias("json_type")))
    none = F.array(F.struct(F.lit(None).cast("string").alias("field_name"), F.lit(None).cast("string").alias("json_type")))
    return parsed.select("delivered_at", F.inline(F.when(F.col("whole"), typed).otherwise(none))).groupBy("field_name", "json_type").agg(
        F.count("*").alias("messages"), F.min("delivered_at").alias("first_delivered_at"), F.max("delivered_at").alias("last_delivered_at"),
    ).select("field_name", "json_type", F.col("field_name").isin(*EVENT_COLUMNS).alias("known_field"), "messages", "first_delivered_at",
             "last_delivered_at")
