"""Declared, all-nullable schemas of the five raw product tables.

Bad rows must survive loading so that the quality checks can count them, so no
column is declared NOT NULL and nothing is validated on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("signup_at", T.TimestampNTZType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("age_group", T.StringType()),
])

RAW_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_sequence", T.IntegerType()),
])

RAW_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("duration_seconds", T.IntegerType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("session_type", T.StringType()),
])

RAW_EXPERIMENTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("experiment_name", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("assigned_at", T.TimestampNTZType()),
    T.StructField("scenario", T.StringType()),
])

RAW_PAYMENTS = T.StructType([
    T.StructField("payment_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("payment_time", T.TimestampNTZType()),
    T.StructField("amount", T.IntegerType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_users": RAW_USERS,
    "raw_events": RAW_EVENTS,
    "raw_sessions": RAW_SESSIONS,
    "raw_experiments": RAW_EXPERIMENTS,
    "raw_payments": RAW_PAYMENTS,
}

RAW_TABLES = tuple(RAW_SCHEMAS)
