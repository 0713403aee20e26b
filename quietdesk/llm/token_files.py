"""Write a corpus as bit-packed token shards, and read it back.

Documents are range-partitioned by id, and each task tokenizes its partition directly into one shard (see
``token_shards``). A Parquet table, ``manifest``, lists the shards with their global token
offsets. It is written last, so a folder without one is incomplete.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)

from quietdesk.llm.text_arrays import (
    to_list_array,
    split_at_offsets,
    slice_by_size,
    slice_by_bytes,
)
from quietdesk.llm.token_encoding import TextEncoder, vocabulary_size
from quietdesk.llm.token_shards import (
    DOCUMENT_DTYPE,
    ShardReader,
    ShardWriter,
    bits_per_token,
)
from quietdesk.runtime.memory import release_unused_memory
from quietdesk.runtime.session import apply_default_settings
from quietdesk.runtime.storage import StoragePath, escape_glob_path

_TEXT_BYTES_PER_BATCH = 1 << 19
_TOKENS_PER_BATCH = 1 << 20
# Keep Arrow batches small: a task holds several copies of each, in addition to its tokenizer and sorted partition.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 * _TEXT_BYTES_PER_BATCH
}


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    text_bytes_per_shard: int = 256 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order. Return the manifest.

    ``folder`` must be new or empty and on shared storage; ``tokenizer_path`` is read on the driver. Token ids
    use the smallest bit width that fits the vocabulary and ``end_id``. Null text is treated as empty and invalid
    UTF-8 is replaced with U+FFFD. Rows are not deduplicated; ties on ``doc_id`` are ordered by a hash of
    the text. A shard is moved to its final path only when complete, and task retries write identical bytes.
    """
    spark = docs.sparkSession
    target = StoragePath(spark, folder)
    if target.names():
        raise FileExistsError(f"{target.uri} is not empty")
    if not 0 <= end_id < 2**31:
        raise ValueError(f"{end_id} is not a token id")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    bits = bits_per_token(max(vocabulary_size(definition), end_id + 1))
    release_unused_memory()
    target.make_folder()

    texts = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("origin")
    )
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(text_bytes / text_bytes_per_shard),
        spark.sparkContext.defaultParallelism,
    )
    sort_cols = [asc_nulls_last("doc_id"), xxhash64("text")]
    # The source partition id acts as a salt, so even exact duplicates can span several shards.
    partitioned = texts.repartitionByRange(
        n_shards, *sort_cols, "origin"
    ).sortWithinPartitions(*sort_cols)

    write_fn = partial(
        _write_shard,
        folder=target.arrow_uri,
        definition=definition,
        end_id=end_id,
        bits=bits,
    )
    shards = partitioned.select("doc_id", make_valid_utf8("text").alias("text"))
    shards = shards.mapInArrow(write_fn, "file string, n_documents long, n_tokens long")
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    with apply_default_settings(spark, _SMALL_BATCH_CONF):
        shards.withColumns({"start": start_offset, "bits": lit(bits)}).write.parquet(
            (target / "manifest").uri
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: ``file``, ``n_documents``, ``n_tokens``, ``start`` (global token offset) and ``bits``."""
    return spark.read.parquet(
        escape_glob_path((StoragePath(spark, folder) / "manifest").uri)
    )


def read_tokens(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``as_bytes`` is set, a binary column of little-endian unsigned 32-bit integers.
    """
    shards = read_manifest(spark, folder).select("file", "start")
    n_shards = max(shards.count(), 1)
    partitioned_by_shard = shards.repartitionById(
        n_shards, regexp_extract("file", r"\d+", 0).cast("int")
    )
    read_fn = partial(
        _read_shards, folder=StoragePath(spark, folder).arrow_uri, as_bytes=as_bytes
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return partitioned_by_shard.mapInArrow(
        read_fn, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    bits: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder, (fs, root) = TextEncoder(definition), FileSystem.from_uri(folder)
    release_unused_memory()
    file_name = f"shard-{TaskContext.get().partitionId():08d}.bin"
    temp_path = f"{root}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        writer = ShardWriter(file, bits)
        for batch in chain([first_batch], batches):
            for row_slice in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                documents = np.empty(len(offsets) - 1, DOCUMENT_DTYPE)
                documents["doc_id"] = batch["doc_id"][row_slice].fill_null(0)
                documents["has_id"] = batch["doc_id"][row_slice].is_valid()
                documents["first_token"] = offsets[:-1] + np.arange(len(documents))
                writer.add(np.insert(ids, offsets[1:], end_id), documents)
        writer.finish()
    fs.move(temp_path, f"{root}/{file_name}")
    yield pa.record_batch(
        {
            "file": [file_name],
            "n_documents": [writer.n_documents],
            "n_tokens": [writer.n_tokens],
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{manifest_row['file']}") as file:
            reader = ShardReader(file)
            for doc_slice in slice_by_size(
                np.diff(reader.document_offsets), _TOKENS_PER_BATCH
            ):
                documents, offsets = (
                    reader.documents[doc_slice],
                    reader.document_offsets[doc_slice.start : doc_slice.stop + 1],
                )
                ids, batch_offsets = (
                    reader.tokens(offsets[0], offsets[-1]).astype("<i4"),
                    offsets - offsets[0],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": manifest_row["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": (
                            split_at_offsets(ids.tobytes(), 4 * batch_offsets).cast(
                                pa.binary()
                            )
                            if as_bytes
                            else to_list_array(batch_offsets, ids)
                        ),
                    }
                )
