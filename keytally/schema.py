"""Record types shared by every job.

A purchase and a per-name total have the same five fields; the total of a
single record is that record unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five purchase fields, in record order.
PURCHASE_FIELDS = ("id", "name", "price", "currency", "timestamp")

PURCHASE_STRUCT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

PURCHASE_DDL = "id STRING, name STRING, price DOUBLE, currency STRING, timestamp BIGINT"

# Currency given to a purchase that does not name one.
DEFAULT_CURRENCY = "RUR"

# Landed topic records: one row per log position (copies share seq).
LOG_STRUCT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

# Request bodies as received by the ingest endpoint.
REQUEST_STRUCT = T.StructType(
    [
        T.StructField("request_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# One store entry: the key and the total as of the batch that wrote it.
STORE_STRUCT = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", PURCHASE_STRUCT),
    ]
)

# Attempts of the store writer; committed_at is null for a failed attempt.
COMMIT_STRUCT = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

RUN_STRUCT = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("application_id", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("stopped_at", T.TimestampType()),
        T.StructField("stop_reason", T.StringType()),
        T.StructField("wiped_local_state", T.BooleanType()),
    ]
)
