"""Landed topic records: de-duplication and parsing of the flow JSON.

A landed record is (kafka_partition, kafka_offset, msg_ts, msg_key, value).  Replays
repeat a record exactly, so (partition, offset) names one record; producer retries
carry a new offset and are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.schemas import LABEL_KEY, STREAM_NUMERIC_FIELDS, snake

RECORD_KEY = ["kafka_partition", "kafka_offset"]
RECORD_COLUMNS = ["kafka_partition", "kafka_offset", "msg_ts", "msg_key"]


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset): replayed copies collapse.

    Copies are identical, so the aggregate keeps any of them; the map-side partial
    aggregate removes most replays before the shuffle.
    """
    return messages.dropDuplicates(RECORD_KEY)


_TYPED_SCHEMA = ", ".join(
    [f"`{k}` double" for k in STREAM_NUMERIC_FIELDS] + [f"`{LABEL_KEY}` string", "_corrupt_record string"])

# A key whose value is a JSON string: '"key" : "'.
_QUOTED_KEY = r'"([^"\\]*)"\s*:\s*"'


def typed_fields(value: Column) -> Column:
    """Struct of the 39 stream fields as doubles, the label and ``_corrupt_record``.

    Spark's JSON reader maps numbers and the bare NaN / Infinity tokens straight to
    doubles.  A quoted value in a double field marks the row in ``_corrupt_record``
    (the other fields are still read); syntax errors leave every field null.
    """
    return F.from_json(value, _TYPED_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"})


def quoted_keys(value: Column, corrupt: Column | None = None) -> Column:
    """Keys whose value is a JSON string, by one regular-expression pass over the text.

    Given the typed reader's ``corrupt`` marker the pass is skipped (null result) for
    rows where no quoted value can have been read as a number: the typed reader flags
    any other quoted text in a double field, and otherwise only the special strings
    'NaN' / 'Infinity' / 'INF' convert.  That keeps the regex off nearly every row.
    """
    found = F.regexp_extract_all(value, F.lit(_QUOTED_KEY), 1)
    if corrupt is None:
        return found
    maybe = corrupt.isNotNull() | value.contains('NaN"') | value.contains('Infinity"') | value.contains('INF"')
    return F.when(maybe, found)


def is_object(value: Column, corrupt: Column) -> Column:
    """True when the text is one JSON object and nothing else.

    Most rows show it by their first and only closing brace.  Others, and those that the typed reader
    flagged, are parsed as the single element of an array, which also finds text after the object.
    """
    flat = corrupt.isNull() & value.startswith("{") & (F.instr(value, "}") == F.length(value))
    alone = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<map<string,string>>")
    return F.when(flat, F.lit(True)).otherwise(F.coalesce((F.size(alone) == 1) & value.rlike(r"\}\s*$"), F.lit(False)))


# What the typed reader makes of a label that isn't a JSON string.
_NOT_TEXT = r"^(-?[0-9].*|[\[{].*|true|false|NaN|[+-]?Infinity|[+-]INF)$"


def label_text(value: Column, label: Column) -> Column:
    """``label`` if the text holds it as a JSON string, else null; only labels that look otherwise are searched for."""
    return F.when(~label.rlike(_NOT_TEXT) | F.array_contains(quoted_keys(value), LABEL_KEY), label)


def parse_flows(messages: DataFrame) -> DataFrame:
    """Row-level parse of the flow JSON into typed columns (no de-duplication).

    JSON numbers and the bare NaN / Infinity tokens give doubles; quoted text, null or
    an absent key give null.  Malformed text gives all-null fields and parse_ok false;
    any object, even ``{}``, gives parse_ok true.  Works on batch and streaming frames.
    The JSON is parsed once (a projection of its own) and each field is then read
    from the struct.
    """
    value = F.col("value")
    step = messages.select(*RECORD_COLUMNS, "value", typed_fields(value).alias("_t"))
    step = step.withColumn("_q", quoted_keys(value, F.col("_t._corrupt_record")))
    step = step.withColumn("parse_ok", is_object(value, F.col("_t._corrupt_record")))
    ok = F.col("parse_ok")
    cols = [F.when(ok & (F.col("_q").isNull() | ~F.array_contains("_q", k)), F.col("_t")[k]).alias(snake(k))
            for k in STREAM_NUMERIC_FIELDS]
    return step.select(*RECORD_COLUMNS, *cols, F.when(ok, label_text(value, F.col("_t")[LABEL_KEY])).alias("label"), ok)


def land_flows(messages: DataFrame) -> DataFrame:
    """Distinct records, parsed: the landed flow table.

    Parsing happens before the de-duplicating shuffle so the shuffle carries typed
    columns rather than the JSON text.
    """
    return distinct_records(parse_flows(messages))


PARSED_SCHEMA_DDL = ", ".join(
    ["kafka_partition int", "kafka_offset bigint", "msg_ts timestamp", "msg_key string"]
    + [f"{snake(k)} double" for k in STREAM_NUMERIC_FIELDS]
    + ["label string", "parse_ok boolean"]
)

MESSAGE_SCHEMA_DDL = "kafka_partition int, kafka_offset bigint, msg_ts timestamp, msg_key string, value string"
