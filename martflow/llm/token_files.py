"""Read and write a corpus as Huffman-coded token ids in independently decodable blocks.

A token folder holds three Parquet tables:

- ``code``: the ``length`` of each ``token_id``'s codeword, which determines the canonical code.
- ``blocks``: one file per shard, in ascending ``doc_id`` order. A block holds whole documents: their
  ``doc_ids`` and ``lengths``, the encoded ``payload`` with its ``checksum``, the bit offsets of its
  ``checkpoints``, and the ``offset`` of its first token within the ``shard``.
- ``shards``: the ``start`` offset of each shard in the token stream. It is written last as a commit
  marker, so an interrupted write cannot be mistaken for a complete one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.arrays import counts_to_offsets
from martflow.llm.frames import releasing_shuffles, materialize
from martflow.llm.huffman import (
    CHECKPOINT_INTERVAL,
    MAX_BITS,
    HuffmanCode,
    compute_code_lengths,
)
from martflow.llm.texts import histogram, text_slices
from martflow.llm.tokenization import Vocabulary
from martflow.operators.joins import broadcast_if_small

BLOCK_TOKENS = 1 << 19
SHARD_TOKENS = 1 << 28

_BLOCK_SCHEMA = (
    "shard long, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "checkpoints array<long>, payload binary, checksum long"
)
# Payloads are unique and large, so skip dictionary encoding and check page sizes every few rows.
_BLOCK_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def _blocks(
    sorted_docs: DataFrame,
    code_lengths: np.ndarray,
    id_type: np.dtype,
    block_tokens: int,
) -> DataFrame:
    """Huffman-encode each partition of ``doc_id`` and packed ``ids`` as one shard."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, offset = HuffmanCode(code_lengths), 0
        for batch in batches:
            for chunk in text_slices(batch["ids"], block_tokens * id_type.itemsize):
                packed = batch["ids"][chunk].to_pylist()
                ids = np.frombuffer(b"".join(packed), id_type)
                payload, checkpoints = code.encode(ids)
                block = {
                    "shard": [TaskContext.get().partitionId()],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(packed)], batch["doc_id"][chunk]
                    ),
                    "lengths": [
                        [len(doc_bytes) // id_type.itemsize for doc_bytes in packed]
                    ],
                    "checkpoints": [checkpoints],
                    "payload": [payload],
                    "checksum": [zlib.crc32(payload)],
                }
                yield pa.record_batch(block)
                offset += len(ids)

    return sorted_docs.select("doc_id", "ids").mapInArrow(
        encode_partition, _BLOCK_SCHEMA
    )


def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    max_bits: int = MAX_BITS,
    block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text once, build a Huffman code from global token counts, and write ``folder``.

    The folder must be new. Every row is a document, including duplicates; a null or empty text is
    encoded as just the end id. Rows sharing a ``doc_id`` are ordered by a hash of their token ids,
    and a null ``doc_id`` sorts last. Documents are never split, so a block's last document may take
    it past ``block_tokens``. There is one shard per shuffle partition, or more if shards would
    otherwise exceed ``shard_tokens``.
    """
    spark = docs.sparkSession
    id_type = vocabulary.id_type
    tokenized = docs.select(
        F.col("doc_id").cast("long"), vocabulary.ids(spark).alias("ids")
    )
    # The row id lets identical rows spread across shards. Their relative order does not matter.
    tiebreakers = {"content": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    tokenized = materialize(tokenized.withColumns(tiebreakers))
    token_counts = histogram(
        tokenized.select("ids"),
        lambda ids: np.frombuffer(b"".join(ids), id_type),
        vocabulary.size,
    )
    code_lengths = compute_code_lengths(token_counts, max_bits)
    code_table = pa.table(
        {
            "token_id": np.arange(len(code_lengths)),
            "length": code_lengths.astype(np.int8),
        }
    )
    spark.createDataFrame(code_table).coalesce(1).write.parquet(f"{folder}/code")

    sort_keys = [F.asc_nulls_last("doc_id"), *tiebreakers]
    min_shards = math.ceil(token_counts.sum() / shard_tokens)
    if min_shards > int(spark.conf.get("spark.sql.shuffle.partitions")):
        sharded = tokenized.repartitionByRange(min_shards, *sort_keys)
    else:
        sharded = tokenized.repartitionByRange(*sort_keys)
    with releasing_shuffles(spark):
        blocks = _blocks(
            sharded.sortWithinPartitions(*sort_keys),
            code_lengths,
            id_type,
            block_tokens,
        )
        blocks.write.options(**_BLOCK_OPTIONS).parquet(f"{folder}/blocks")

    totals = (
        _read_blocks(spark, folder)
        .groupBy("shard")
        .sum("n_tokens")
        .toArrow()
        .sort_by("shard")
    )
    shards = pa.table(
        {"shard": totals[0], "start": counts_to_offsets(totals[1].to_numpy())[:-1]}
    )
    spark.createDataFrame(shards).coalesce(1).write.parquet(f"{folder}/shards")


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def read_tokens(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the documents in a token folder whose first token offset is in [``start``, ``stop``).

    Each row has ``doc_id``, its ``start`` offset in the stream, ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers. Decoding begins at the last checkpoint before the first
    requested document. A checksum mismatch raises an error.
    """
    code_table = spark.read.parquet(f"{folder}/code").toArrow().sort_by("token_id")
    code_lengths = code_table["length"].to_numpy()

    def decode_block(block: dict[str, pa.Scalar], code: HuffmanCode) -> pa.RecordBatch:
        base = block["start"].as_py()
        payload = block["payload"].as_py()
        if zlib.crc32(payload) != block["checksum"].as_py():
            raise ValueError(f"the block at token {base} of {folder} is damaged")
        bounds = counts_to_offsets(block["lengths"].values.to_numpy())
        start_doc, stop_doc = np.searchsorted(
            base + bounds[:-1], [start, max(start, stop)]
        )
        bounds = bounds[start_doc : stop_doc + 1]
        first_checkpoint, n_skipped = divmod(bounds[0], CHECKPOINT_INTERVAL)
        checkpoints = block["checkpoints"].values.to_numpy()[
            first_checkpoint : bounds[-1] // CHECKPOINT_INTERVAL + 1
        ]
        ids = code.decode(payload, checkpoints, n_skipped + bounds[-1] - bounds[0])[
            n_skipped:
        ].astype("<u4")
        offsets = (bounds - bounds[0]).tolist()
        columns = {
            "doc_id": block["doc_ids"].values[start_doc:stop_doc],
            "start": base + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": pa.array(
                [ids[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()
            ),
        }
        return pa.record_batch(columns)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(code_lengths)
        for batch in batches:
            for values in zip(*batch.columns):
                yield decode_block(dict(zip(batch.schema.names, values)), code)

    return (
        _read_blocks(spark, folder)
        .join(broadcast_if_small(spark.read.parquet(f"{folder}/shards")), "shard")
        .withColumn("start", F.col("start") + F.col("offset"))
        .filter((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))
        .mapInArrow(
            decode_partition, "doc_id long, start long, n_tokens long, ids binary"
        )
    )
