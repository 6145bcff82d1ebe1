"""Topic message encoding and decoding.

An activity event is a text key joining its fields with '|' and a JSON value
whose fields are all strings; a prediction message carries typed fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_SEPARATOR = "|"

# Field order of an activity event message.
EVENT_FIELDS = ["user_id", "movie_id", "value", "timestamp", "event_type"]

EVENT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("prediction", T.FloatType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
])


def message_key(*cols: Column | str) -> Column:
    """Join the non-null fields with '|', escaping nothing."""
    return F.concat_ws(KEY_SEPARATOR, *[F.col(c) if isinstance(c, str) else c for c in cols])


def encode_json(*cols: Column | str) -> Column:
    """A JSON object of the named fields in order; null fields are left out.

    Spark's JSON writer emits no spaces, escapes quote, backslash and control
    characters and writes non-ASCII text as is.
    """
    return F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]))


def bytes_text(c: Column | str) -> Column:
    """Binary message field as UTF-8 text."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def is_json_object(text: Column | str) -> Column:
    """True when the whole text is one JSON object (not an array, a scalar, garbage, or an object and more)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.json_object_keys(t).isNotNull() & (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1)


def decode_json(text: Column | str, schema: T.StructType) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.from_json(t, schema)


def decode_typed_json(text: Column | str, schema: T.StructType) -> Column:
    """Decode an object whose fields must have the schema's types; null when one of them has another type."""
    t = F.col(text) if isinstance(text, str) else text
    parsed = F.from_json(t, T.StructType([*schema.fields, T.StructField("_mistyped", T.StringType())]), {"columnNameOfCorruptRecord": "_mistyped"})
    return F.when(parsed["_mistyped"].isNull(), F.struct(*[parsed[f].alias(f) for f in schema.fieldNames()]))


def with_new_fields(text: Column | str, schema: T.StructType) -> Column:
    """The whole object as a variant when it has fields beside those of ``schema``, else null.

    Later readers can query such fields with ``variant_get`` before anyone
    declares them. An object that names a field twice gives null.
    """
    t = F.col(text) if isinstance(text, str) else text
    known = F.array(*[F.lit(f) for f in schema.fieldNames()])
    return F.when(F.size(F.array_except(F.json_object_keys(t), known)) > 0, F.try_parse_json(t))
