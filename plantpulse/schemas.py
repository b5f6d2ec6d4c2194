"""Declared schemas of the stored tables and of the wire message.

Wire field names (``valeur``, ``timestamp``, ``type_capteur``) appear only in
the decoder and encoder; the library's columns are English.
"""

from __future__ import annotations

from pyspark.sql import types as T

SENSOR_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

ANOMALY_SCORES = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

MACHINE_REGISTRY = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("machine_type", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("target_temp", T.DoubleType()),
        T.StructField("target_vib", T.DoubleType()),
        T.StructField("alpha_temp", T.DoubleType()),
        T.StructField("alpha_vib", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

MACHINE_CHANGES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("machine_type", T.StringType()),
        T.StructField("target_temp", T.DoubleType()),
        T.StructField("target_vib", T.DoubleType()),
    ]
)

ALERT_THRESHOLDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TRAINING_READINGS = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("label", T.LongType()),
    ]
)

MAINTENANCE_LOG = T.StructType(
    [
        T.StructField("intervention_id", T.LongType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

STATE_LOG = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

TABLES = {
    "sensor_messages": SENSOR_MESSAGES,
    "anomaly_scores": ANOMALY_SCORES,
    "machine_registry": MACHINE_REGISTRY,
    "machine_changes": MACHINE_CHANGES,
    "alert_thresholds": ALERT_THRESHOLDS,
    "training_readings": TRAINING_READINGS,
    "maintenance_log": MAINTENANCE_LOG,
    "state_log": STATE_LOG,
}

# Clean reading, the output of the cleaning step.
READINGS = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("sensor_type", T.StringType()),
    ]
)
