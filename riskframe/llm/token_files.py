"""Store a corpus as one concatenated array of token ids, with Elias-Fano encoded document boundaries.

The array is split into shards, each written by one task, and each shard into blocks of whole documents. Parquet is
only the container format, providing atomic commits on any file system Spark supports. The output directory contains:

``blocks``
    One row per block: ``ids``, little-endian unsigned integers of ``id_bytes`` each; ``bounds``, the Elias-Fano
    encoded document start offsets and final end offset; ``doc_ids`` with their minimum and maximum; and
    ``shard`` with ``block_start``, the block's token offset within its shard.
``shards``
    One row per shard with ``shard_start``, its global token offset. Written last, so it marks the store as complete.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_overlap,
    asc_nulls_last,
    col,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from riskframe.functions.columns import create_literal_df
from riskframe.llm.documents import text_or_empty
from riskframe.llm.elias_fano import EliasFano
from riskframe.llm.ragged import (
    RaggedArray,
    to_python_list,
    is_space,
    slices_by_size,
    text_slices,
)
from riskframe.llm.vocabulary import (
    WordCache,
    read_byte_level_tokenizer,
    make_worker_cache_getter,
)
from riskframe.operators.joins import broadcast_if_small

BLOCK_SCHEMA = """
    shard int, block_start bigint, least_doc_id bigint, greatest_doc_id bigint, doc_ids array<bigint>,
    bounds struct<count: int, low_width: int, low_bits: binary, high_bits: binary, select_samples: binary>,
    id_bytes int, ids binary
"""
SHARD_SCHEMA = "shard int, shard_start bigint"

# Rows are 1-2 MB, so Parquet must check its buffer sizes after every row. Readers hold one row group in memory.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
# Limit the input per call, since the tokenizer uses on the order of a hundred bytes of memory per token.
_BYTES_PER_CALL = 8192
_WORDS_PER_RUN = 32


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text with the ``tokenizers`` library, append ``end_id``, and write the ids sorted by ``doc_id``.

    ``path`` must not exist. Null and empty texts are stored as just ``end_id``. All rows are written, including
    duplicates; ties on ``doc_id`` are broken by a hash of the text, and null ids sort last. Other columns are
    ignored. A very long text gets a larger block instead of being split. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    schema = StructType.fromDDL(BLOCK_SCHEMA)
    tokenizer_json = read_byte_level_tokenizer(tokenizer_path)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        <= 0xFFFF
        else 4
    )
    get_word_cache = make_worker_cache_getter(
        spark, partial(WordEncoder, tokenizer_json)
    )
    encode = partial(
        _encode_blocks, get_word_cache, end_id, id_bytes, to_arrow_schema(schema)
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    # Include the input partition id in the range key to spread heavily duplicated rows across shards.
    shards = (
        documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .withColumn("shard", spark_partition_id())
        .repartitionByRange(*sort_keys, "shard")
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", spark_partition_id())
    )
    shards.mapInArrow(encode, schema).write.options(
        **_LARGE_ROW_PARQUET_OPTIONS
    ).parquet(f"{path}/blocks")

    # Safe to collect: one row per shuffle partition, regardless of corpus size.
    shard_sizes = (
        _read_blocks(spark, path)
        .groupBy("shard")
        .agg(expr("sum(length(ids) div id_bytes)"))
        .collect()
    )
    shard_starts, total_tokens = [], 0
    for shard, size in sorted(shard_sizes):
        shard_starts.append((shard, total_tokens))
        total_tokens += size
    create_literal_df(spark, shard_starts, SHARD_SCHEMA).write.parquet(f"{path}/shards")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each stored document, optionally filtered by ``doc_ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit integers,
    terminated by the end id. When ``doc_ids`` is given, only blocks containing a requested id are decoded.
    """
    blocks = _read_blocks(spark, path)
    if doc_ids is not None:
        requested_ids = lit(list(doc_ids)).cast("array<bigint>")
        in_range = (col("least_doc_id") <= array_max(requested_ids)) & (
            col("greatest_doc_id") >= array_min(requested_ids)
        )
        blocks = blocks.where(in_range & arrays_overlap("doc_ids", requested_ids))
    shards = broadcast_if_small(spark.read.parquet(f"{path}/shards"))
    return blocks.join(shards, "shard").mapInArrow(
        partial(_unpack_documents, doc_ids),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")


class WordEncoder:
    """Tokenizes words in batches, then splits the token ids by word using each token's byte length."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())

    def __call__(self, words: pa.Array) -> RaggedArray:
        word_bytes = RaggedArray.from_bytes(words)
        # The tokenizer already splits between a printable character and whitespace, so such words can stay joined.
        boundaries = word_bytes.offsets[1:-1]
        prev_bytes = word_bytes.values[boundaries - 1]
        next_bytes = word_bytes.values[boundaries]
        can_join = (prev_bytes > 0x20) & (prev_bytes < 0x80) & is_space(next_bytes)
        can_join[::_WORDS_PER_RUN] = False
        runs = RaggedArray(
            word_bytes.values,
            np.delete(word_bytes.offsets, np.flatnonzero(can_join) + 1),
        )

        texts = to_python_list(runs.to_binary().view(pa.large_string()))
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.concatenate(
            [
                encode([texts[rows]])[0].ids
                for rows in slices_by_size(runs.lengths, _BYTES_PER_CALL)
            ]
        )
        return RaggedArray(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), word_bytes.offsets, side="right"
            ),
        )


def _encode_blocks(
    memo: Callable[[], WordCache],
    end_id: int,
    id_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block_start = 0
    for block in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        tokens = memo().over(block["text"])
        ids = np.insert(
            tokens.values.astype(f"<u{id_bytes}"), tokens.offsets[1:], end_id
        )
        row = {
            "shard": block["shard"][0].as_py(),
            "block_start": block_start,
            "least_doc_id": pc.min(block["doc_id"]).as_py(),
            "greatest_doc_id": pc.max(block["doc_id"]).as_py(),
            "doc_ids": block["doc_id"].to_pylist(),
            "bounds": EliasFano.encode(
                tokens.offsets + np.arange(len(tokens) + 1)
            )._asdict(),
            "id_bytes": id_bytes,
            "ids": ids.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([row], schema)
        block_start += len(ids)


def _unpack_documents(
    wanted: Sequence[int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        doc_ids = pa.array(block["doc_ids"], pa.int64())
        row_indices = np.arange(len(doc_ids))
        if wanted is not None:
            row_indices = row_indices[
                pc.is_in(doc_ids, pa.array(wanted, pa.int64())).to_numpy(
                    zero_copy_only=False
                )
            ]
        bounds = EliasFano(**block["bounds"])
        starts, ends = bounds.at(row_indices), bounds.at(row_indices + 1)
        ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")
        doc_token_ids = [
            ids[start:end].astype("<u4").tobytes()
            for start, end in zip(starts, ends, strict=True)
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(row_indices),
                "start": block["shard_start"] + block["block_start"] + starts,
                "n_tokens": ends - starts,
                "ids": pa.array(doc_token_ids, pa.binary()),
            }
        )
