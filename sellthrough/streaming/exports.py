"""Load exports as they arrive: CSV files and workbooks of any layout into the merged fact table.

Each micro-batch reads its files once, finds their header and columns, cleans the lines and adds them
to the fact store, which merges only the months they touch.  The batch's number is stored with the
change, so a batch that is repeated after a failure changes nothing.  Files that cannot be used and
lines without a readable date are recorded beside the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sellthrough.operators import clean
from sellthrough.plans import ingest
from sellthrough.sources import fact_store, grid as grid_source
from sellthrough.streaming.common import read_batches, run

FILES = "path string, modificationTime timestamp, length bigint, content binary"
ERRORS = "file_id bigint, file_name string, reason string, batch_id long"
BAD_LINES = "file_id bigint, line_no int, date_text string, reason string, batch_id long"


def read_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the files that arrive in a folder or below it, each once, oldest first.

    A file is known by its path; its time of arrival decides who keeps an overlapping row.
    """
    reader = spark.readStream.format("binaryFile").schema(FILES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        F.xxhash64("path").alias("file_id"), F.regexp_extract("path", "([^/]*)$", 1).alias("file_name"),
        F.col("modificationTime").alias("uploaded_at"), "content")


def _take(out_dir: str):
    def take(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        work = f"{out_dir}/work/batch_id={batch_id}"

        def written(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{work}/{name}")
            return spark.read.schema(df.schema).parquet(f"{work}/{name}")

        about = written(files.drop("content"), "files")
        grid = written(grid_source.scan_files(files, "file_id", "file_name"), "grid")
        broken = grid.filter("error is not null")
        readable = grid.join(broken.select("source_file"), "source_file", "left_anti")
        cleaned = written(clean.clean_lines(ingest.arrived_lines(readable, about), about), "cleaned")

        reasons = broken.groupBy(F.col("source_file").cast("bigint").alias("file_id")).agg(F.max("error").alias("error"))
        unused = (about.join(cleaned.select("file_id").distinct(), "file_id", "left_anti").join(reasons, "file_id", "left")
                  .select("file_id", "file_name", F.coalesce("error", F.lit("no lines below a header with a date and a quantity"))
                          .alias("reason")))
        unused.write.mode("overwrite").parquet(f"{out_dir}/errors/batch_id={batch_id}")
        clean.quarantine(cleaned).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        staged = clean.staged_rows(cleaned).join(about.select("file_id", "uploaded_at"), "file_id")
        fact_store.change_files(spark, f"{out_dir}/facts", added=staged, number=batch_id)

    return take


def load_arrived(files: DataFrame, out_dir: str) -> None:
    """Take every file that has arrived since the last run.

    ``files`` is a stream with one row per file: file_id (whole number, unique), file_name,
    uploaded_at and content, and optionally channel and data_type where they are known.
    """
    run(files.writeStream.foreachBatch(_take(out_dir)).option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True).start())


def facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged fact table over all files loaded so far."""
    return fact_store.merged_facts(spark, f"{out_dir}/facts")


def errors(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files that gave no lines, with the reason."""
    return read_batches(spark, f"{out_dir}/errors", ERRORS).drop("batch_id")


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines left out because their date could not be read, with file and line."""
    return read_batches(spark, f"{out_dir}/quarantine", BAD_LINES).drop("batch_id")
