"""Reading transformations: smoothing, clipping, wire encoding and state labels."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.functions.display import round_half_up, shortest_decimal
from plantpulse.functions.jsontext import json_string
from plantpulse.operators.joins import broadcast_if_small
from plantpulse.operators.sequence import key_columns

# Executors unpickle the smoothing functions by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Smoothing factors used when the registry has none (temperature, vibration).
DEFAULT_ALPHAS = {"temperature": 0.05, "vibration": 0.2}
# Physical limits of the simulated sensors, used to clip instead of dropping.
CLAMP_LIMITS = {"temperature": (31.0, 149.0), "vibration": (0.1, 4.9)}
# Topic suffix per sensor type.
TOPIC_SUFFIX = {"temperature": "temp", "vibration": "vib"}


def with_alpha(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach each reading's smoothing factor from the exactly matching registry row."""
    alphas = registry.select("machine_id", "alpha_temp", "alpha_vib")
    j = readings.join(broadcast_if_small(alphas), "machine_id", "left")
    alpha = F.when(
        F.col("sensor_type") == "temperature", F.coalesce("alpha_temp", F.lit(DEFAULT_ALPHAS["temperature"]))
    ).otherwise(F.coalesce("alpha_vib", F.lit(DEFAULT_ALPHAS["vibration"])))
    return j.withColumn("alpha", alpha).drop("alpha_temp", "alpha_vib")


def _first_rows(batch: pa.RecordBatch, keys: list[str], before: tuple | None) -> tuple[np.ndarray, tuple]:
    """Which rows of a sorted batch begin a group of equal ``keys``, and the keys of its last row; ``before`` are those of the batch before."""
    columns = [batch.column(k) for k in keys]
    n = batch.num_rows
    first = np.zeros(n, bool)
    first[0] = before != tuple(c[0].as_py() for c in columns)
    for c in columns:
        first[1:] |= pc.not_equal(c.slice(1), c.slice(0, n - 1)).to_numpy(zero_copy_only=False).astype(bool)
    return first, tuple(c[n - 1].as_py() for c in columns)


def smooth_series(readings: DataFrame, order: list[str], bucket_seconds: int = 6 * 3600) -> DataFrame:
    """Exponential smoothing per (machine, sensor type): ``s = (1 - a) * s_prev + a * x``.

    The first reading of a series seeds ``s`` with its own value.  The
    recurrence is affine, so each (series, bucket) group is reduced to its
    effect ``s_out = (1 - a)^m * s_in + L``; a pass over the small table of
    buckets chains those effects per series, and a last pass replays each
    bucket exactly from its incoming state.  A series is spread by bucket (six
    hours by default: about 11,000 rows at one reading per two seconds).  Every
    pass streams over sorted rows, many groups to a batch, and holds one batch at a time.
    Needs columns ``value``, ``alpha`` and the ``order`` columns; ``ts`` and ``value`` are not NULL.
    """
    df, kcols = key_columns(readings, ["machine_id", "sensor_type"])
    df = df.withColumn("_b", F.floor(F.unix_micros(F.col("ts")) / F.lit(bucket_seconds * 1_000_000)))
    part = [*kcols, "_b"]
    key_schema = ", ".join(f"{k} {t}" for k, t in df.select(*part).dtypes)

    def effects_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, decay, local, head = None, 1.0, 0.0, 0.0
        for batch in batches:
            if not batch.num_rows:
                continue
            last = before
            first, before = _first_rows(batch, part, last)
            rows = []  # the groups that end in this batch: last row's place, decay, local, first value
            for i, (new, v, a) in enumerate(zip(first.tolist(), batch.column("value").to_pylist(), batch.column("alpha").to_pylist())):
                if new:
                    if i or last is not None:
                        rows.append((i - 1, decay, local, head))
                    decay, local, head = 1.0, 0.0, v
                decay *= 1.0 - a
                local = (1.0 - a) * local + a * v
            if rows:
                yield _effects(batch, last, rows)
        if before is not None:
            yield _effects(None, before, [(-1, decay, local, head)])

    def _effects(batch: pa.RecordBatch | None, last: tuple | None, rows: list[tuple]) -> pa.RecordBatch:
        places = [r[0] for r in rows]
        keys = []
        for j, (k, t) in enumerate(zip(part, key_types)):
            inside = batch.column(k).take(pa.array([p for p in places if p >= 0], pa.int64())).to_pylist() if batch is not None else []
            keys.append(pa.array(([last[j]] if places[0] < 0 else []) + inside, t))
        return pa.RecordBatch.from_arrays([*keys, *(pa.array([r[c] for r in rows], pa.float64()) for c in (1, 2, 3))], names=[*part, "_decay", "_local", "_first"])

    key_types = [{"boolean": pa.bool_(), "string": pa.string(), "bigint": pa.int64()}[t] for _, t in df.select(*part).dtypes]
    placed = df.select(*part, *order, "value", "alpha").repartition(*part).sortWithinPartitions(*part, *order)
    effects = placed.select(*part, "value", "alpha").mapInArrow(effects_of, key_schema + ", _decay double, _local double, _first double")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, s = None, 0.0
        for batch in batches:
            if not batch.num_rows:
                continue
            first, before = _first_rows(batch, kcols, before)
            starts = []
            for new, decay, local, head in zip(first.tolist(), *(batch.column(c).to_pylist() for c in ("_decay", "_local", "_first"))):
                s = head if new else s
                starts.append(s)
                s = decay * s + local
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in part), pa.array(starts, pa.float64())], names=[*part, "_start"])

    starts = effects.repartition(*kcols).sortWithinPartitions(*part).mapInArrow(chain, key_schema + ", _start double")
    # Each bucket's start goes ahead of its rows, as one more row of the same shuffle.
    led = df.unionByName(starts, allowMissingColumns=True).repartition(*part)
    led = led.sortWithinPartitions(*part, F.col("_start").isNull(), *order)
    columns = readings.columns

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = 0.0
        for batch in batches:
            smoothed = []
            for start, v, a in zip(*(batch.column(c).to_pylist() for c in ("_start", "value", "alpha"))):
                if start is None:
                    s = (1.0 - a) * s + a * v
                    smoothed.append(s)
                else:
                    s = start
            rows = batch.filter(pc.is_null(batch.column("_start")))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in columns), pa.array(smoothed, pa.float64())], names=[*columns, "smoothed"])

    return led.mapInArrow(replay, T.StructType([*readings.schema.fields, T.StructField("smoothed", T.DoubleType())]))


def clamp_readings(decoded: DataFrame, limits: dict | None = None) -> DataFrame:
    """Clip values into each type's limits instead of dropping them.

    Only the types in ``limits`` are kept.  NaN becomes the upper limit, NULL
    stays NULL; ``clipped`` tells whether the value changed.
    """
    limits = limits or CLAMP_LIMITS
    st, v = F.col("sensor_type"), F.col("value")
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for name, (a, b) in limits.items():
        lo = F.when(st == name, F.lit(a)).otherwise(lo)
        hi = F.when(st == name, F.lit(b)).otherwise(hi)
    clipped_value = F.when(v.isNull(), F.lit(None).cast("double")).when(F.isnan(v), hi).otherwise(
        F.least(F.greatest(v, lo), hi)
    )
    return decoded.filter(st.isin(list(limits))).withColumns(
        {
            "value": clipped_value,
            "clipped": F.when(v.isNull(), F.lit(None).cast("boolean")).otherwise(~clipped_value.eqNullSafe(v)),
        }
    )


def encode_readings(readings: DataFrame, site: str = "plant1") -> DataFrame:
    """Readings back to wire messages: per-machine topic and JSON payload text.

    The payload keys come in the sensors' order with ``", "`` and ``": "``
    separators; the value is rounded half away from zero to two decimals and
    the time is UTC in whole seconds.  Readings without a time or machine id
    are skipped.
    """
    r = readings.filter(F.col("ts").isNotNull() & F.col("machine_id").isNotNull())
    suffix = F.lit(None).cast("string")
    for name, s in TOPIC_SUFFIX.items():
        suffix = F.when(F.col("sensor_type") == name, F.lit(s)).otherwise(suffix)
    value_text = shortest_decimal(round_half_up(F.col("value"), 2))
    ts_text = F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    payload = F.concat(
        F.lit('{"machine_id": '),
        json_string(F.col("machine_id")),
        F.lit(', "valeur": '),
        value_text,
        F.lit(', "timestamp": "'),
        ts_text,
        F.lit('", "type_capteur": '),
        json_string(F.col("sensor_type")),
        F.lit("}"),
    )
    topic = F.concat(F.lit(site + "/"), F.col("machine_id"), F.lit("/"), suffix)
    return r.select("msg_partition", "msg_offset", topic.alias("topic"), payload.alias("payload"))


def label_readings(readings: DataFrame, state: Column, normal: str = "NORMAL") -> DataFrame:
    """``label`` 1 when the recorded operating state is not ``normal``, else 0; NULL while the state is unknown."""
    return readings.withColumn("label", (state != F.lit(normal)).cast("bigint"))
