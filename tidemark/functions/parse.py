"""Column functions that turn raw messages into typed events.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.schemas import PAYLOAD_SCHEMA

# ISO-8601 forms accepted for an event time: a date-time with "T", seconds,
# an optional fraction and an optional "Z" or +hh:mm offset; a date alone;
# a four-digit year alone.
_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
_YEAR_ONLY = r"^\d{4}\z"

_CORRUPT = "_corrupt_record"
# Non-numeric number tokens the parser accepts but a strict syntax check does not.
_NON_NUMERIC = r"([:\[,]\s*)(NaN|-?Infinity)"


def decode_envelope(messages: DataFrame, ingest_time: Column | None = None) -> DataFrame:
    """Key and value as UTF-8 text plus lineage: the raw table's row shape.

    ``ingested_at`` is one value per query run (per micro-batch on a stream).
    """
    stamp = ingest_time if ingest_time is not None else F.current_timestamp()
    return messages.select(
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        stamp.alias("ingested_at"),
    )


def _marked_parse(text: Column, schema: T.StructType) -> Column:
    with_marker = T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])
    return F.from_json(
        text,
        with_marker,
        {"mode": "PERMISSIVE", "allowSingleQuotes": "true", "columnNameOfCorruptRecord": _CORRUPT},
    )


def _keep_if_well_formed(parsed: Column, text: Column) -> Column:
    # The parser marks both broken syntax and wrong-typed fields; only for
    # those marked rows is the text re-checked for syntax, and a row that is
    # not one well-formed object yields no fields at all.
    return F.when(parsed[_CORRUPT].isNull() | is_json_object(text), parsed.dropFields(_CORRUPT))


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one well-formed JSON object; NaN and Infinity count as numbers."""
    return F.json_object_keys(F.regexp_replace(text, _NON_NUMERIC, "$1 0")).isNotNull()


def parse_payload(text: Column, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """Lenient JSON parse of one event payload against ``schema``.

    Unknown fields are ignored, a field of the wrong type is null while the
    rest survive, single quotes are accepted and NaN is kept; text that is
    not one well-formed JSON object gives no fields.  On DataFrames prefer
    ``with_payload``, which parses each value exactly once.
    """
    return _keep_if_well_formed(_marked_parse(text, schema), text)


def with_payload(df: DataFrame, text_col: str, schema: T.StructType = PAYLOAD_SCHEMA, out: str = "payload") -> DataFrame:
    """``df`` with the parsed payload of ``text_col`` in column ``out``.

    The parse runs in its own projection, so the parsed struct is computed
    once per row and then only read.
    """
    parsed = df.withColumn("_parsed", _marked_parse(F.col(text_col), schema))
    return parsed.withColumn(out, _keep_if_well_formed(F.col("_parsed"), F.col(text_col))).drop("_parsed")


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp, null for anything that is not a time.

    Text without an offset is read as UTC whatever the session time zone;
    fraction digits beyond microseconds are cut off.  Never fails.
    """
    # Asked of date-times only, where the sign of an offset is the sixth character from the end.
    has_zone = F.endswith(text, F.lit("Z")) | F.substring(text, -6, 1).isin("+", "-")
    with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    normalized = (
        F.when(text.rlike(_DATE_TIME), with_zone)
        .when(text.rlike(_DATE_ONLY), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(_YEAR_ONLY), F.concat(text, F.lit("-01-01T00:00:00Z")))
    )
    return F.try_to_timestamp(normalized)


def sequence(time_col: str = "event_time", offset_col: str = "offset") -> Column:
    """Composite change sequence: event time, then offset as the tie-break.

    Structs compare field by field, so the struct orders like the pair.
    """
    return F.struct(F.col(time_col).alias("event_time"), F.col(offset_col).alias("offset"))


def payload_all_null(payload_col: str = "payload", fields=None) -> Column:
    """True when every field of the parsed payload is null."""
    names = fields if fields is not None else PAYLOAD_SCHEMA.fieldNames()
    any_set = F.lit(False)
    for n in names:
        any_set = any_set | F.col(f"{payload_col}.{n}").isNotNull()
    return ~any_set


def utf8_length(text: Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(text).cast("long")
