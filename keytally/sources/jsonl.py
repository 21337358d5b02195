"""JSON Lines output: the answers of the ingest and read endpoints as files.

Each row becomes one JSON document with exactly the five purchase keys,
null values written as ``null``.  Writing is distributed: one file per
task, never one array assembled on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.json import purchase_json


def with_json(rows: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus ``json``: the row's five fields as an object."""
    return rows.select(
        *keep,
        purchase_json(
            F.col("id"), F.col("name"), F.col("price"), F.col("currency"), F.col("timestamp"),
            keep_nulls=True,
        ).alias("json"),
    )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write rows holding a ``json`` column as JSON Lines text files."""
    rows.select("json").write.mode("errorifexists").text(path)
