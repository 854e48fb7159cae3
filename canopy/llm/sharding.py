"""Dealing rows to shards by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone, without
a table of ring positions. With one shard more, only the rows that the new shard
takes change their place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.numbering import numbered

#: Parts in which the rows of one shard are numbered.
PARTS = 256


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard from 0 to ``shards`` - 1 of each 64-bit key; every key jumps ahead until it would leave the range."""
    state, last, ahead = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        last[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        ahead[moving] = ((last[moving] + 1) * (2.0**31 / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1))).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return last.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key of any type; null is a key like any other."""

    @F.pandas_udf("int")
    def dealt(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy().view(np.uint64), shards))

    return dealt(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and slot (gapless from 0 in each shard) of every row, with its size in bytes and checksum.

    Repeated keys land in one shard; a null text is empty. ``grown_shard`` is the
    shard with one shard more. Size: UTF-8 bytes and 16 for the record itself.
    """
    size, checksum = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16, F.crc32(F.coalesce(F.encode(text, "UTF-8"), F.lit(b"")))
    rows = docs.select(F.col(key).alias("doc_id"), size.alias("size"), checksum.alias("text_crc32"))
    rows = rows.withColumns({"shard": shard_of(F.col("doc_id"), shards), "part": F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(PARTS))})
    placed = numbered(rows, "shard", ["part"], [F.col("doc_id"), F.col("size"), F.col("text_crc32")], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
