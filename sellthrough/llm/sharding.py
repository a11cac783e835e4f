"""Deal documents into shards by jump consistent hashing.

The shard of a document depends only on its key and the number of shards, without a table of
shard positions.  When a shard is added, the documents that move all move into the new one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType

from sellthrough.llm.common import in_order, running_before, saved

SHARDS = 40
ROW_BYTES = 16    # stored beside each text: its id and length


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard (0 to shards - 1) of each 64-bit key."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard, jump = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    active = np.arange(len(state))
    while len(active):
        shard[active] = jump[active]
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[active] >> np.uint64(33)).astype(np.float64) + 1.0)
        jump[active] = ((shard[active] + 1) * step).astype(np.int64)
        active = active[jump[active] < shards]
    return shard.astype(np.int32)


def _shard_of(shards: int):
    @F.pandas_udf(IntegerType())
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards))

    return shard


def assign_shards(docs: DataFrame, id: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document.

    Returns the id, size (UTF-8 bytes of the text plus 16), text_crc32, law ('key': the key and
    the number of shards decide), shard, slot (0, 1, ... by ascending id within a shard) and
    grown_shard, the shard if there were one more.  Whole-number ids are the keys; other ids are
    hashed first.  Null texts count as empty, rows without an id share the key 0, and rows with
    the same id share a shard.
    """
    whole = dict(docs.dtypes)[id] in ("tinyint", "smallint", "int", "bigint")
    key = F.col(id).cast("long") if whole else F.xxhash64(F.col(id))
    text_ = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(
        F.col(id).alias("id"), (F.octet_length(text_) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text_).alias("text_crc32"), F.coalesce(F.when(F.col(id).isNotNull(), key), F.lit(0)).alias("key"))
    dealt = saved(sized.select("id", "size", "text_crc32", _shard_of(shards)("key").alias("shard"),
                               _shard_of(shards + 1)("key").alias("grown_shard")), "shards")
    placed = in_order(dealt, "shard", "id", "text_crc32")
    # At most a row for each partition and each shard: a shard's rows lie in adjacent partitions.
    runs = placed.groupBy("shard", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    runs = running_before(runs, "part", "rows", "shard").select("shard", "part", "first", "before")
    return (placed.join(F.broadcast(runs), ["shard", "part"])
            .select(F.col("id").alias(id), "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("row") - F.col("first") + F.col("before")).alias("slot"), "grown_shard"))
