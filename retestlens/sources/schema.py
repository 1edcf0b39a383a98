"""Schemas of the raw inspection log and its companion tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 13 columns station software writes, in file order; all but dt are raw text.
RAW_COLUMNS = (
    "dt",
    "inspected_at",
    "unit_id",
    "model",
    "line",
    "reader_ip",
    "jig",
    "test_name",
    "result",
    "fail_item",
    "station",
    "error_code",
    "duration",
)

RAW_SCHEMA = StructType(
    [StructField("dt", IntegerType(), True)]
    + [StructField(c, StringType(), True) for c in RAW_COLUMNS[1:]]
)

LATE_SCHEMA = StructType(RAW_SCHEMA.fields + [StructField("received_at", TimestampType(), True)])

# The typed log every analysis starts from.
EVENT_COLUMNS = (
    "dt",
    "inspected_at",
    "epoch_s",
    "unit_id",
    "model",
    "line",
    "reader_ip",
    "jig",
    "test_name",
    "result",
    "fail_item",
    "station",
    "error_code",
    "duration",
)

EVENT_SCHEMA = StructType(
    [
        StructField("dt", IntegerType(), True),
        StructField("inspected_at", TimestampType(), True),
        StructField("epoch_s", LongType(), True),
    ]
    + [StructField(c, StringType(), True) for c in EVENT_COLUMNS[3:13]]
    + [StructField("duration", DoubleType(), True)]
)

# The segmented attempt table both reports read.
SEGMENT_COLUMNS = (
    "inspected_at",
    "unit_id",
    "model",
    "fixture",
    "station",
    "test_name",
    "prev_step",
    "step",
    "session_id",
    "retry_id",
    "result",
    "prev_error_code",
    "error_code",
    "fail_item",
    "duration",
)

# Report columns, in output order.
REPORT_COLUMNS = (
    "model",
    "station",
    "test_name",
    "first_fail_item",
    "true_alarm_episodes",
    "false_alarm_episodes",
    "true_alarm_attempts",
    "false_alarm_attempts",
    "true_alarm_duration",
    "false_alarm_duration",
    "fixture_changes",
    "true_alarm_avg_duration",
    "false_alarm_avg_duration",
    "reproduction_rate",
    "no_alarm_episodes",
    "no_alarm_attempts",
    "no_alarm_duration",
    "no_alarm_avg_duration",
)

REPORT_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in REPORT_COLUMNS[:4]]
    + [StructField(c, DoubleType() if c.endswith(("duration", "rate")) else LongType(), True) for c in REPORT_COLUMNS[4:]]
)

ROUTE_SCHEMA = StructType(
    [
        StructField("model", StringType(), True),
        StructField("station", StringType(), True),
        StructField("position", IntegerType(), True),
    ]
)

ERROR_CODE_SCHEMA = StructType(
    [
        StructField("error_code", StringType(), False),
        StructField("meaning", StringType(), False),
        StructField("drives_retry", BooleanType(), False),
    ]
)
