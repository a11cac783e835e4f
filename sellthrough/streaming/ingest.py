"""Streaming intake: append every arriving file once; merge when the table is read.

The staged layer is append-only, one folder per micro-batch.  The merged fact table is derived
on read (collapse of repeated rows, latest file wins, purchases of sold SKUs), because a later
file can both shadow earlier rows and revive a purchase that nothing had sold yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellthrough.operators import merge
from sellthrough.schema import FACT_COLUMNS, FACT_SCHEMA
from sellthrough.streaming.common import batch_writer, read_batches, read_landing, run


def ingest_files(spark: SparkSession, landing_dir: str, out_dir: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Take every file that has arrived since the last run into ``<out_dir>/staged``."""
    stream = read_landing(spark, landing_dir, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(batch_writer(f"{out_dir}/staged"))
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    run(query)


def staged(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/staged", FACT_SCHEMA).select(*FACT_COLUMNS)


def merged_facts(spark: SparkSession, out_dir: str, ledger: DataFrame) -> DataFrame:
    """The fact table over everything ingested so far."""
    return merge.merge_facts(staged(spark, out_dir), ledger)
