"""Where Kafka producers place a keyed record: murmur2 of the key's bytes."""

from __future__ import annotations

import sys
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys are hashed in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEED, _FACTOR, _BITS = 0x9747B28C, 0x5BD1E995, 0xFFFFFFFF


@lru_cache(100_000)
def murmur2(key: str) -> int:
    """The 32-bit murmur2 hash of the key's UTF-8 bytes, without its sign bit."""
    data = key.encode()
    value = _SEED ^ len(data)
    whole = len(data) & ~3
    for at in range(0, whole, 4):
        part = int.from_bytes(data[at : at + 4], "little") * _FACTOR & _BITS
        value = value * _FACTOR & _BITS ^ (part ^ part >> 24) * _FACTOR & _BITS
    if whole < len(data):
        value = (value ^ int.from_bytes(data[whole:], "little")) * _FACTOR & _BITS
    value = (value ^ value >> 13) * _FACTOR & _BITS
    return (value ^ value >> 15) & 0x7FFFFFFF


def producer_partition(key: Column, partitions: int) -> Column:
    """The topic partition of a non-null string key."""

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: murmur2(key) % partitions)

    return place(key)
