"""Store a tokenized corpus as wavelet matrices, one per shard, and read documents back.

A stored corpus is a Parquet table with one row per shard: a run of whole documents in ascending
id order, about ``SHARD_TOKENS`` tokens long.  A shard holds its documents' ids and ends and its
tokens as a wavelet matrix, which answers lookups and counts without unpacking the tokens.  Spark
writes the files, so they can lie in any store and a lost task leaves nothing half-written.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from sellthrough.llm.common import running_before
from sellthrough.llm.pieces import PieceIds, around_specials, byte_letters, splitter
from sellthrough.llm.wavelet import WaveletMatrix
from sellthrough.session import work_dir
from sellthrough.sources.store import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
# How a byte-level tokenizer splits a text into pieces that it encodes one by one.
PIECES = r" ?[\p{L}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_DOCUMENT = 0
SHARD_TOKENS = 1 << 20


class _Encoder:
    """Token ids of whole texts, by a tokenizer that encodes each different piece once."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.specials = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.pieces = splitter(PIECES)
        letters, tokenize = byte_letters(), tokenizer.model.tokenize
        self.ids_of = PieceIds(lambda piece: np.array(
            [t.id for t in tokenize("".join(map(letters.__getitem__, piece.encode("utf-8", "replace"))))], "<u2").tobytes())

    def __call__(self, text: str) -> bytes:
        parts = []
        for part in around_specials(text, self.specials):
            if isinstance(part, int):
                parts.append(np.array([part], "<u2").tobytes())
            else:
                parts.extend(map(self.ids_of.__getitem__, self.pieces(part)))
        return b"".join(parts)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> _Encoder:
    return _Encoder(tokenizer_json)


def _shards(batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    """Shards of the documents of one task, which come in ascending id order."""
    encode = _encoder(tokenizer.value)
    end = np.array([END_OF_DOCUMENT], "<u2").tobytes()
    part, start, size = TaskContext.get().partitionId(), 0, 0
    ids, ends, texts = [], [], []

    def shard(id_type: pa.DataType) -> pa.RecordBatch:
        matrix = WaveletMatrix.of(np.frombuffer(b"".join(texts), "<u2")).to_bytes()
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([size], pa.int64()),
             pa.array([ids], pa.list_(id_type)), pa.array([ends], pa.list_(pa.int64())), pa.array([matrix])],
            names=["part", "start", "n_tokens", "ids", "ends", "matrix"])

    for batch in batches:
        for id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            packed = encode(text.as_py() or "") + end
            size += len(packed) // 2
            ids.append(id)
            ends.append(size)
            texts.append(packed)
            if size >= shard_tokens:
                yield shard(batch.column(0).type)
                start, size = start + size, 0
                ids, ends, texts = [], [], []
    if ids:
        yield shard(batch.column(0).type)


def write_tokens(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text",
                 tokenizer: str | None = None, shard_tokens: int = SHARD_TOKENS) -> None:
    """Tokenize every text, end it with id 0, and write all in ascending id order to ``path``.

    Null texts are empty; rows without an id come first; rows that share an id are ordered
    by a hash of their texts.  ``tokenizer`` is the path of a byte-level tokenizer file with at most 65,536 ids, by
    default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    (texts.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
     .mapInArrow(partial(_shards, tokenizer=shared, shard_tokens=shard_tokens),
                 f"part int, start long, n_tokens long, ids array<{id_type}>, ends array<long>, matrix binary")
     .write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            start, size, ids, ends, matrix = (batch.column(k)[row] for k in range(5))
            tokens = WaveletMatrix.from_bytes(size.as_py(), matrix.as_buffer()).tokens().astype("<u4").tobytes()
            ends = ends.values.to_numpy()
            starts = np.r_[0, ends[:-1]]
            sums = [zlib.crc32(tokens[4 * a:4 * b]) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [ids.values, pa.array(starts + start.as_py()), pa.array(ends - starts), pa.array(sums, pa.int64())],
                names=["id", "start", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, path: str, id: str = "doc_id") -> DataFrame:
    """Position and checksum of every stored document's tokens.

    Returns the id, start (tokens of all documents before it), n_tokens (with the end token) and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """
    shards = spark.read.parquet(path)
    id_type = shards.schema["ids"].dataType.elementType.simpleString()
    # One row per task that wrote the files; tasks wrote adjacent ranges of ids.
    parts = running_before(shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens")), "part", "tokens")
    placed = shards.join(F.broadcast(parts), "part").select(
        (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids", "ends", "matrix")
    documents = placed.mapInArrow(_documents, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
    return documents.withColumnRenamed("id", id)


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often a token occurs in the stored corpus: one row with ``occurrences``."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [WaveletMatrix.from_bytes(n.as_py(), m.as_buffer()).count(token)
                     for n, m in zip(batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["found"])

    shards = spark.read.parquet(path).select("n_tokens", "matrix")
    return shards.mapInArrow(counts, "found long").agg(F.coalesce(F.sum("found"), F.lit(0)).alias("occurrences"))


def tokenize_and_reread(docs: DataFrame, id: str = "doc_id", text: str = "text",
                        tokenizer: str | None = None) -> DataFrame:
    """Store the corpus in a fresh folder of the work folder and read its documents back."""
    spark = docs.sparkSession
    path = run_folder(f"{work_dir(spark)}/llm", "tokens")
    write_tokens(docs, path, id, text, tokenizer)
    return read_documents(spark, path, id)
