"""The decoded record stream: each log position once, parsed once.

A first stream drops redelivered copies, decodes what is left and appends it to a
folder of Parquet files.  Every other stream of the job (totals, traces, the
caller's own) reads that folder, so no value is parsed or compared again.

Copies can come at any later time, so every position must be remembered.  The
state holds one bit for each: a partition's offsets are cut into blocks of
``BLOCK``, and each block's bits are one state entry, thousands of times fewer
than records.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keytally.sources import log as L

# The bitmaps are kept by Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Offsets that share one state entry.
BLOCK = 1 << 12


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of one block whose offset comes for the first time."""
    seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)).astype(bool) if state.exists else np.zeros(BLOCK, bool)
    for rows in batches:
        place = (rows["offset"] % BLOCK).to_numpy()
        new = ~seen[place] & ~rows["offset"].duplicated().to_numpy()
        seen[place] = True
        yield rows[new].drop(columns="block")
    state.update((np.packbits(seen).tobytes(),))


def first_deliveries(landed: DataFrame) -> DataFrame:
    """A landed stream without redelivered copies, however late they come.

    Copies are identical, so the first to come stands for all.  The ``key`` of
    the records, which carries no meaning, is left out.
    """
    rows = landed.select("seq", "partition", "offset", "value", F.unix_micros("published_at").alias("published_us"))
    blocks = rows.withColumn("block", F.floor(F.col("offset") / BLOCK))
    distinct = blocks.groupBy("partition", "block").applyInPandasWithState(
        _unseen, rows.schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )
    return distinct.select("seq", "partition", "offset", "value", F.timestamp_micros("published_us").alias("published_at"))


def decoded_stream(landed: DataFrame, dedupe: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct decoded purchases of a landed stream.

    Decoding comes after the shuffle by block, so it runs over all shuffle
    partitions, however few the source has.
    """
    return L.decode(first_deliveries(landed) if dedupe else landed, carry)


class DecodedRecords:
    """A folder of decoded records that one stream writes and others read."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, "records")
        self.checkpoint = os.path.join(folder, "checkpoints", "records")
        self.schema = None

    def start(self, landed: DataFrame, dedupe: bool = True, trigger: dict | None = None) -> StreamingQuery:
        """Start decoding a landed stream; with ``availableNow``, wait for its end.

        Each micro-batch's files are listed exactly once, so a restart neither
        skips nor repeats a record.
        """
        records = decoded_stream(landed, dedupe, carry=("published_at",))
        self.schema = records.schema
        trigger = trigger or {"availableNow": True}
        query = (
            records.writeStream.format("parquet").option("checkpointLocation", self.checkpoint).trigger(**trigger).start(self.path)
        )
        if "availableNow" in trigger:
            query.awaitTermination()
        return query

    def stream(self, spark: SparkSession, files_per_trigger: int | None = None) -> DataFrame:
        """The decoded records as a stream of their own."""
        reader = spark.readStream.schema(self.schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(self.path)
