"""From raw broker records to clean readings.

The archive is at-least-once: a broker record ``(msg_partition, msg_offset)``
may be stored several times, always identically.  Every step here is a
narrow (per-row) transformation except :func:`distinct_records`, which is one
hash aggregation with map-side combining, so a record stored very many times
collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.jsontext import (
    JSON_OPTIONS,
    is_plain,
    is_single_json_value,
    key_value_starts,
    last_value_kind,
    payload_text,
    plain_number,
    plain_string,
    plain_values,
)
from plantpulse.functions.timeparse import parse_iso_timestamp

RECORD_KEY = ["msg_partition", "msg_offset"]

# Site plant1: plant1/<one level>/temp or /vib, and the older flat plant1/temp and plant1/vib.
ACCEPTED_TOPICS = r"^plant1/([^/]*/)?(temp|vib)\z"

# Physically plausible ranges per sensor type, inclusive at both ends.
VALID_RANGES = {"temperature": (30.0, 150.0), "vibration": (0.0, 5.0)}

_WIRE_SCHEMA = "machine_id string, valeur double, timestamp string, type_capteur string"

# Outcomes of validation that keep the reading (the checks apply in the order of
# with_outcome: bad_topic, malformed, not_object, unknown_type, no_value,
# out_of_range, then accepted_no_time or accepted).
ACCEPTED_OUTCOMES = ("accepted", "accepted_no_time")


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per broker record; stored copies are identical, so any copy will do."""
    return messages.dropDuplicates(RECORD_KEY)


def count_copies(messages: DataFrame) -> DataFrame:
    """One row per broker record with ``copies``, the number of stored rows holding it."""
    return messages.groupBy(*RECORD_KEY).agg(
        F.first("msg_key").alias("msg_key"),
        F.first("topic").alias("topic"),
        F.first("payload").alias("payload"),
        F.first("arrival_ts").alias("arrival_ts"),
        F.count(F.lit(1)).alias("copies"),
    )


def accepted_topic(topic: Column, pattern: str = ACCEPTED_TOPICS) -> Column:
    """Whole-topic, case-sensitive match of the accepted sensor topics."""
    return F.coalesce(topic.rlike(pattern), F.lit(False))


def filter_topics(messages: DataFrame, pattern: str = ACCEPTED_TOPICS) -> DataFrame:
    """Keep messages published on accepted topics."""
    return messages.filter(accepted_topic(F.col("topic"), pattern))


def well_formed(payload: Column) -> Column:
    """Valid UTF-8 holding exactly one JSON value (object or not)."""
    return is_single_json_value(payload_text(payload))


def malformed_reason(payload: Column) -> Column:
    """``not_utf8``, ``not_json`` or NULL for a well-formed payload."""
    text = payload_text(payload)
    return F.when(text.isNull(), "not_utf8").when(~is_single_json_value(text), "not_json")


def with_decoded(messages: DataFrame) -> DataFrame:
    """Add the four decoded reading fields and a ``_shape`` column.

    ``_shape`` is ``malformed``, ``not_object`` or ``object``.  Fields of a
    non-object or malformed payload are NULL.  A field is NULL when missing,
    null or of the wrong JSON kind (a quoted number is not a number); with
    repeated keys the last occurrence decides.

    Plain payloads, which are nearly all, are read by one regular expression.  For the
    others one parse serves both checks and fields: ``[payload]`` read as an array of
    reading structs is non-NULL with one non-NULL element exactly when the
    payload is one well-formed JSON object.  Only what is then left is parsed
    again, lazily, to tell non-objects from malformed text.  The work is layered
    so each parse and scan runs once per row, and the fields are emitted by a
    one-row generator, so a later filter on them cannot be pushed below and
    re-evaluate the parse.
    """
    fields = [("machine_id", "machine_id", "string"), ("valeur", "value", "number"),
              ("timestamp", "_ts_text", "string"), ("type_capteur", "sensor_type", "string")]
    keys = [key for key, _, _ in fields]
    cols = messages.columns
    text = messages.withColumn("_text", payload_text(F.col("payload")))
    matched = text.select(*cols, "_text", plain_values(F.col("_text"), keys).alias("_values"))
    plain = is_plain(F.col("_text"), F.col("_values"))
    wrapped = F.concat(F.lit("["), F.col("_text"), F.lit("]"))
    array = F.from_json(wrapped, f"array<struct<{_WIRE_SCHEMA}>>", JSON_OPTIONS)
    parsed = matched.select(*cols, "_text", F.when(plain, F.col("_values")).alias("_values"), F.when(~plain, array).alias("_arr"))
    # CASE keeps the second parse to texts that need it, which AND and OR do not.
    closed = F.when(F.col("_text").contains("]"), is_single_json_value(F.col("_text"))).otherwise(True)  # only a bracket can end the array early
    obj = F.when((F.size("_arr") == 1) & F.get(F.col("_arr"), 0).isNotNull(), closed).otherwise(False)
    checked = parsed.select(*cols, "_text", "_values", obj.alias("_obj"), F.get(F.col("_arr"), 0).alias("_parsed"))
    checked = checked.withColumn("_starts", F.when(F.col("_obj"), key_value_starts(F.col("_text"), keys)))
    direct = {"string": plain_string, "number": plain_number}
    read = checked.select(
        *cols, "_text", (F.col("_values").isNotNull() | F.col("_obj")).alias("_obj"),
        *[
            F.when(F.col("_values").isNotNull(), direct[kind](F.col("_values"), number))
            .when(F.col("_obj"), F.when(last_value_kind(F.col("_starts"), key) == kind, F.col("_parsed")[key]))
            .alias(f"_value_{key}")
            for number, (key, _, kind) in enumerate(fields, 1)
        ],
    )
    shape = (
        F.when(F.col("_obj"), "object")
        .when(is_single_json_value(F.col("_text")), "not_object")
        .otherwise("malformed")
    )
    row = F.struct(shape.alias("_shape"), *[F.col(f"_value_{key}").alias(name) for key, name, _ in fields])
    typed = read.select(*cols, F.inline(F.array(row)))
    return typed.withColumn("ts", parse_iso_timestamp(F.col("_ts_text"))).drop("_ts_text")


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode payloads into ``machine_id, value, ts, sensor_type``, keyed by record.

    ``keep`` names input columns carried along (for example ``arrival_ts``).
    The shape check is not needed here and is pruned from the plan.
    """
    narrow = messages.select(*RECORD_KEY, "payload", *[c for c in keep if c not in RECORD_KEY])
    return with_decoded(narrow).select(*RECORD_KEY, "machine_id", "value", "ts", "sensor_type", *keep)


def known_type(sensor_type: Column) -> Column:
    return sensor_type.isin(list(VALID_RANGES))


def in_range(sensor_type: Column, value: Column, ranges: dict | None = None) -> Column:
    """True when the value lies in its type's range (NULL and NaN never do)."""
    ranges = ranges or VALID_RANGES
    cond = F.lit(False)
    for name, (lo, hi) in ranges.items():
        cond = cond | ((sensor_type == name) & value.between(lo, hi))
    return F.coalesce(cond, F.lit(False))


def filter_valid(decoded: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Keep readings of a known sensor type (exact text) with a plausible value."""
    return decoded.filter(in_range(F.col("sensor_type"), F.col("value"), ranges))


def clean_readings(messages: DataFrame) -> DataFrame:
    """Accepted, decoded and valid readings: the clean readings table.

    The topic filter runs before decoding, so rejected messages are never parsed.
    Columns: msg_partition, msg_offset, machine_id, value, ts, sensor_type.
    """
    return filter_valid(decode_messages(filter_topics(messages)))


def valid_readings(messages: DataFrame) -> DataFrame:
    """Clean readings of the distinct broker records of an archive."""
    return clean_readings(distinct_records(messages))


def with_outcome(messages: DataFrame) -> DataFrame:
    """Add ``outcome``, the first validation step a message fails, or its acceptance."""
    d = with_decoded(messages)
    st, v = F.col("sensor_type"), F.col("value")
    outcome = (
        F.when(~accepted_topic(F.col("topic")), "bad_topic")
        .when(F.col("_shape") == "malformed", "malformed")
        .when(F.col("_shape") == "not_object", "not_object")
        .when(st.isNull() | ~known_type(st), "unknown_type")
        .when(v.isNull() | F.isnan(v), "no_value")
        .when(~in_range(st, v), "out_of_range")
        .when(F.col("ts").isNull(), "accepted_no_time")
        .otherwise("accepted")
    )
    return d.withColumn("outcome", outcome).drop("_shape")


def validation_report(messages: DataFrame) -> DataFrame:
    """Distinct records counted per validation outcome."""
    return (
        with_outcome(distinct_records(messages))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Distinct records that fail validation, with the reason and the raw payload."""
    return (
        with_outcome(distinct_records(messages))
        .filter(~F.col("outcome").isin(*ACCEPTED_OUTCOMES))
        .select(*RECORD_KEY, "topic", F.col("outcome").alias("reason"), "arrival_ts", "payload")
    )


def drop_malformed(messages: DataFrame) -> DataFrame:
    """Keep records whose payload is well-formed JSON text."""
    return messages.filter(well_formed(F.col("payload")))


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Records whose payload is not well formed, with reason ``not_utf8`` or ``not_json``."""
    return messages.withColumn("reason", malformed_reason(F.col("payload"))).filter(F.col("reason").isNotNull())


# Machine status topics of site plant1: plant1/<one level>/status.
STATUS_TOPICS = r"^plant1/[^/]*/status\z"
_STATUS_SCHEMA = "machine_id string, state string"


def decode_status(messages: DataFrame) -> DataFrame:
    """Status messages (``{"machine_id", "state"}``) of the status topics, decoded.

    Same rules as readings: one well-formed JSON object, fields of the wrong
    kind are NULL and the last repeated key wins.  Keeps ``arrival_ts``.
    """
    st = messages.filter(accepted_topic(F.col("topic"), STATUS_TOPICS)).select(*RECORD_KEY, "payload", "arrival_ts")
    text = st.withColumn("_text", payload_text(F.col("payload")))
    wrapped = F.concat(F.lit("["), F.col("_text"), F.lit("]"))
    parsed = text.withColumn("_arr", F.from_json(wrapped, f"array<struct<{_STATUS_SCHEMA}>>", JSON_OPTIONS))
    closed = ~F.col("_text").contains("]") | is_single_json_value(F.col("_text"))  # only a bracket can end the array early
    obj = F.coalesce((F.size("_arr") == 1) & F.get(F.col("_arr"), 0).isNotNull() & closed, F.lit(False))
    checked = parsed.select(
        *RECORD_KEY, "arrival_ts", obj.alias("_obj"), F.get(F.col("_arr"), 0).alias("_p"),
        F.when(obj, key_value_starts(F.col("_text"), ["machine_id", "state"])).alias("_starts"),
    )
    return checked.select(
        *RECORD_KEY,
        "arrival_ts",
        *[
            F.when(F.col("_obj") & (last_value_kind(F.col("_starts"), k) == "string"), F.col("_p")[k]).alias(k)
            for k in ["machine_id", "state"]
        ],
    )
