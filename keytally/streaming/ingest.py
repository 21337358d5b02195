"""Continuous ingest: request batches in, topic records out.

Stateless per request: validation and binding are narrow projections, so the
stream needs no state.  One query parses each body once and writes one file
topic.  Its sink commits each micro-batch exactly once, so a restart neither
skips nor repeats a request.  A refused request publishes nothing; it leaves one
row in the same files that has a ``reason`` and no ``pos``, which
:func:`published_stream` and :func:`published` leave out and :func:`refused` reports.

A record's place in the order of arrival is ``(request_seq, pos)``, whatever the
ids' size and however many elements a request has.  Readers that need one number
for it get it from :func:`published`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytally.sources import requests as R
from keytally.sources import topic as T

INGESTED = "request_seq BIGINT, pos INT, received_at TIMESTAMP, reason STRING, key STRING, value STRING, published_at TIMESTAMP"
PARTITIONS = 2


def ingested(requests: DataFrame) -> DataFrame:
    """A topic record for each accepted element, and a row for each refused request."""
    rows = R.classify(requests).select(
        "request_seq", "received_at", "reason", F.posexplode_outer(R.accepted_elements()).alias("pos", "e")
    ).where("pos is not null or reason is not null")
    bound = rows.select("request_seq", "pos", "received_at", "reason", *R.bind_element(F.col("e"), F.col("received_at")))
    return bound.select(
        "request_seq", F.col("pos").cast("int").alias("pos"), "received_at", "reason", F.lit(None).cast("string").alias("key"),
        F.when(F.col("pos").isNotNull(), R.record_json()).alias("value"), F.current_timestamp().alias("published_at"),
    )


def start_ingest(requests: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Start appending accepted purchases of a request stream to the topic in ``folder``.

    Parsing the bodies takes far longer than reading them, so the requests are dealt
    over all cores first, however few files they come in.
    """
    cores = requests.sparkSession.sparkContext.defaultParallelism
    return (
        ingested(requests.repartition(cores))
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(folder, "checkpoints", "ingest"))
        .trigger(**(trigger or {"availableNow": True}))
        .start(_topic(folder))
    )


def _topic(folder: str) -> str:
    return os.path.join(folder, "topic")


def published_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The published records as a stream."""
    return spark.readStream.schema(INGESTED).parquet(_topic(folder)).where("pos is not null")


def published(spark: SparkSession, folder: str) -> DataFrame:
    """``(request_seq, pos, seq, key, value)`` of every published record.

    ``seq`` counts the records in order of arrival.
    """
    records = spark.read.schema(INGESTED).parquet(_topic(folder)).where("pos is not null")
    return T.number(records, T.new_topic(PARTITIONS)).select("request_seq", "pos", "seq", "key", "value")


def refused(spark: SparkSession, folder: str) -> DataFrame:
    """The refused requests with the reason."""
    return spark.read.schema(INGESTED).parquet(_topic(folder)).where("reason is not null").select("request_seq", "reason")
