"""Write a corpus as range-coded token ids and read it back.

A token directory has one file per shard, range-partitioned by ascending `doc_id`. Each file is a
sequence of blocks of whole documents, encoded and checksummed independently by `range_coder`.
Parquet is the container format, so Spark can commit the files on any file system, task retries
leave no partial output, and readers can seek to a block.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from swapshelf.llm.batches import share
from swapshelf.llm.frames import ColumnScope, document_key, adaptive_left_join
from swapshelf.llm.range_coder import CorruptBlockError, decode_block, encode_block
from swapshelf.llm.tokenizing import TextEncoder
from swapshelf.operators.frames import aggregate
from swapshelf.operators.running import RunningAggregate, with_running_aggregates
from swapshelf.sources.scratch import materialize

# `position` is the block's token offset within its shard; `lengths` are per-document token counts.
BLOCK_SCHEMA = (
    "shard long, position long, n_tokens long, doc_ids array<long>, lengths array<long>,"
    " coded binary"
)

# Rows are large and already compressed. Readers hold one row group in memory at a time.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = 2**22,
) -> None:
    """Tokenize each `text`, append `end_id` and write the ids to a new directory in `doc_id` order.

    All rows are written, including duplicates. A null or empty text produces only `end_id`. Null
    `doc_id`s sort last, and ties on `doc_id` are broken by a hash of the text. Other columns are
    ignored. A block is flushed at the first document boundary at or after `block_tokens`, so a very
    long text is never split and all its ids are held in one task's memory. Empty input produces a
    directory with no blocks.
    """
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    if not 0 <= end_id < encoder.vocabulary:
        raise ValueError(f"the end id must lie below {encoder.vocabulary}")
    keyed_df = ColumnScope(documents, "doc_id", "text").rows.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        document_key().alias("key"),
        # Acts as a salt, so that even a heavily duplicated row can spread across shards.
        spark_partition_id().alias("origin"),
    )
    sorted_df = keyed_df.repartitionByRange("key", "origin").sortWithinPartitions("key")
    encode_fn = partial(
        _encode_shard, share(documents.sparkSession, encoder), end_id, block_tokens
    )
    blocks_df = sorted_df.select("doc_id", "text").mapInArrow(encode_fn, BLOCK_SCHEMA)
    blocks_df.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Decode a token directory into `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array, or little-endian 32-bit integers if `packed`. A corrupt block fails the job.
    """
    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes_df = materialize(aggregate(blocks_df, ["shard"], size="sum(n_tokens)"))
    offsets_df = with_running_aggregates(
        sizes_df, [], ["shard"], before=RunningAggregate("sum", "size", before=True)
    )
    joined_df = adaptive_left_join(
        blocks_df, offsets_df.drop("size"), "shard"
    ).selectExpr("before + position AS start", "doc_ids", "lengths", "coded")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return joined_df.mapInArrow(partial(_decode_blocks, packed), schema)


def _encode_shard(
    shared: Callable[[], TextEncoder],
    end_id: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder, offset = shared(), 0
    for doc_ids, encoded_docs in _tokenize_into_blocks(
        encoder, end_id, block_tokens, batches
    ):
        ids = np.frombuffer(b"".join(encoded_docs), encoder.typecode)
        yield pa.record_batch(
            {
                "shard": [TaskContext.get().partitionId()],
                "position": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [
                    [len(document) // ids.itemsize for document in encoded_docs]
                ],
                "coded": [encode_block(ids, encoder.vocabulary)],
            }
        )
        offset += len(ids)
    # An idle worker would otherwise retain the buffers allocated for its largest batch.
    pa.default_memory_pool().release_unused()


def _tokenize_into_blocks(
    encoder: TextEncoder,
    end_id: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, list[bytes]]]:
    end_bytes = np.array(end_id, encoder.typecode).tobytes()
    doc_ids, encoded_docs, n_tokens = [], [], 0
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            doc_ids.append(doc_id)
            encoded_docs.append(ids + end_bytes)
            n_tokens += len(encoded_docs[-1]) // len(end_bytes)
            if n_tokens >= block_tokens:
                yield doc_ids, encoded_docs
                doc_ids, encoded_docs, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, encoded_docs


def _decode_blocks(
    packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, encoded_block in zip(*batch.columns):
            ids = decode_block(encoded_block.as_py())
            offsets = np.cumsum([0, *lengths.as_py()])
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "the documents of a token block do not add up to its ids"
                )
            if packed:
                documents = pa.array(
                    [chunk.tobytes() for chunk in np.split(ids, offsets[1:-1])]
                )
            else:
                documents = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
            columns = [
                doc_ids.values,
                start.as_py() + offsets[:-1],
                lengths.values,
                documents,
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])
