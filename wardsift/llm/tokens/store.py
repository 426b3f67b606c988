"""Store a tokenized corpus in directly addressable shards, sorted by ascending `doc_id`.

Documents are range-partitioned by id, and each task encodes and writes its own shards. A Parquet
manifest, written last, lists the shards and their global token offsets. Task retries are
idempotent: they write the same bytes to the same file names.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardsift.llm.batches import to_binary_array, split_by_size
from wardsift.llm.tokens.addressable import encode, decode_at, decode_range
from wardsift.llm.tokens.encoding import (
    EncodedTexts,
    Encoder,
    prepare_texts_for_encoding,
)
from wardsift.llm.tokens.shards import Shard, open_shard, write_shard
from wardsift.runtime import folders
from wardsift.runtime.scratch import materialize

_SHARD_METADATA_SCHEMA = (
    "task long, first_token long, file string, n_bytes long, n_tokens long, n_documents long, "
    "first_doc_id long, last_doc_id long"
)
_TOKENS_PER_SHARD = 1 << 24
_SHARDS_PER_TASK = 4
_TOKENS_PER_BATCH = 1 << 17

# Positions are matched to shards by an equi-join on segments of 2**_SEGMENT_BITS tokens.
_SEGMENT_BITS = 20


@dataclass(frozen=True)
class TokenStore:
    """A folder of shards, which must be accessible to Spark and PyArrow on every executor."""

    spark: SparkSession
    folder: str

    def write(self, documents: DataFrame, encoder: Encoder) -> None:
        """Encode all documents and write them to the folder, which must not already exist.

        An empty text encodes to just the end id. Rows with duplicate ids are kept, in byte order.
        """
        if folders.exists(self.spark, self.folder):
            raise FileExistsError(self.folder)
        texts = prepare_texts_for_encoding(documents)
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        shard_metadata = sorted_texts.mapInArrow(
            partial(_write_shards, self._shards(), encoder), _SHARD_METADATA_SCHEMA
        )
        shards = materialize(shard_metadata, "shards").rows

        # The unpartitioned window only processes one row per task.
        task_totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("own"))
        task_offset = F.sum("own").over(Window.orderBy("task")) - F.col("own")
        with_offsets = shards.join(
            task_totals.select("task", task_offset.alias("earlier")), "task"
        )
        manifest = with_offsets.withColumn(
            "first_token", F.col("first_token") + F.col("earlier")
        )
        manifest.drop("task", "earlier").write.parquet(
            f"{self.folder}/manifest.parquet"
        )

    def manifest(self) -> DataFrame:
        """Return one row per shard with its `file`, `first_token`, sizes and document id range."""
        return self.spark.read.parquet(f"{self.folder}/manifest.parquet")

    def read(self) -> DataFrame:
        """Return `doc_id`, global `start` offset, `n_tokens` and 32-bit `token_ids` per document."""
        shards = self.manifest().select("file", "first_token")
        parallelism = self.spark.sparkContext.defaultParallelism
        repartitioned = shards.repartition(
            max(parallelism, shards.count() // _SHARDS_PER_TASK)
        )
        schema = "doc_id long, start long, n_tokens long, token_ids binary"
        return repartitioned.mapInArrow(
            partial(_read_documents, self._shards()), schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return `position` and `token_id` for each row, dropping out-of-range positions."""
        first_token = F.col("first_token")
        position = F.col("position")
        last_token = first_token + F.col("n_tokens") - 1
        to_segment = partial(F.shiftright, numBits=_SEGMENT_BITS)
        shards = self.manifest().withColumn(
            "stretch",
            F.explode(F.sequence(to_segment(first_token), to_segment(last_token))),
        )
        requested = positions.select(position.cast("long")).withColumn(
            "stretch", to_segment(position)
        )
        matched = requested.join(shards, "stretch").filter(
            position.between(first_token, last_token)
        )
        shard_offsets = matched.select(
            "file", "position", (position - first_token).alias("place")
        )
        lookup_fn = partial(_lookup_tokens, self._shards())
        return shard_offsets.sortWithinPartitions("file").mapInArrow(
            lookup_fn, "position long, token_id long"
        )

    def _shards(self) -> str:
        return folders.qualify_path(self.spark, f"{self.folder}/shards")


def _write_shards(
    folder: str, encoder: Encoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    first_token = 0
    for shard_index, (doc_ids, ids, bounds) in enumerate(
        _group_into_shards(encoder.encode(batches))
    ):
        filename = f"{partition_id:07d}-{shard_index:05d}.dac"
        entry = {
            "task": partition_id,
            "first_token": first_token,
            "file": filename,
            "n_bytes": write_shard(
                folder, filename, Shard(doc_ids, bounds, encode(ids))
            ),
            "n_tokens": len(ids),
            "n_documents": len(doc_ids),
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
        }
        yield pa.RecordBatch.from_pylist([entry])
        first_token += len(ids)


def _group_into_shards(encoded: Iterable[EncodedTexts]) -> Iterator[EncodedTexts]:
    """Buffer whole documents until a shard is full, downcasting token ids to the smallest dtype."""
    downcast = (
        part._replace(ids=part.ids.astype(np.min_scalar_type(part.ids.max())))
        for part in encoded
    )
    for first_part in downcast:
        parts = [first_part]
        n_tokens = len(first_part.ids)
        while n_tokens < _TOKENS_PER_SHARD and (part := next(downcast, None)):
            parts.append(part._replace(bounds=part.bounds[1:] + n_tokens))
            n_tokens += len(part.ids)
        yield EncodedTexts(*map(np.concatenate, zip(*parts)))


def _read_documents(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = open_shard(f"{folder}/{entry['file']}")
        for start, stop in split_by_size(shard.bounds, _TOKENS_PER_BATCH):
            bounds = shard.bounds[start : stop + 1]
            ids = decode_range(shard.levels, bounds[0], bounds[-1])
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[start:stop],
                    "start": bounds[:-1] + entry["first_token"],
                    "n_tokens": np.diff(bounds),
                    "token_ids": to_binary_array(ids, bounds - bounds[0]),
                }
            )


def _lookup_tokens(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for run in batch["file"].value_counts().to_pylist():
            shard_rows = batch.slice(offset, run["counts"])
            levels = open_shard(f"{folder}/{run['values']}").levels
            ids = decode_at(levels, shard_rows["place"].to_numpy())
            yield pa.record_batch(
                {"position": shard_rows["position"], "token_id": ids.astype(np.int64)}
            )
            offset += run["counts"]
