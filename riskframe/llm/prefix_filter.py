"""Bucket texts by rare shingles when they overlap too much for LSH bands to separate them.

Implements prefix filtering with a positional bound (Xiao et al., 2008), which has no false negatives. Order all
shingles globally, rarest first, and take the first shingle two sets share. Any earlier shingle in either set is
outside their intersection, so it must appear early in both for the pair to meet the similarity threshold. Common
boilerplate sorts last and only produces candidate pairs among texts that contain little else.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    xxhash64,
)

from riskframe.llm.documents import make_text_udf
from riskframe.llm.minhash import MinHash
from riskframe.llm.ragged import RaggedArray
from riskframe.operators.joins import ROWS_PER_SALT, find_hot_keys, lookup
from riskframe.workspace import stage_as_parquet


def build_rare_shingle_buckets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(doc_id, bucket)`` rows such that every near-duplicate pair in ``texts`` shares a bucket.

    ``texts`` needs a ``doc_id``, which may have duplicates, and a non-null ``text``. Shingle frequencies are computed
    over all texts, and hot keys are salted. Shingles are only sorted within a single text, never globally.
    """

    def can_meet_threshold(other_prefix_length: Column) -> Column:
        """Check whether a match can start at this shingle, given how many shingles precede it in the other set."""
        return 100 * col("from_here") >= minhash.min_percent * (
            col("n_shingles") + other_prefix_length
        )

    shingle_sets = stage_as_parquet(
        _build_shingle_sets(texts, minhash), "crowd-shingles"
    )
    ranked_shingles = _find_shared_shingles(shingle_sets).join(
        shingle_sets.drop("shingles"), "set_no"
    )
    prefixes = stage_as_parquet(
        ranked_shingles.filter(can_meet_threshold(lit(0))).drop("set_no"), "prefixes"
    )
    min_prefix_length = F.min(col("n_shingles") - col("from_here")).alias(
        "fewest_before"
    )
    bucket_stats = stage_as_parquet(
        prefixes.groupBy("bucket").agg(min_prefix_length, count("*").alias("count")),
        "prefix-buckets",
    )
    candidates = lookup(
        prefixes,
        bucket_stats.filter(col("count") > 1),
        "bucket",
        "inner",
        find_hot_keys(bucket_stats, "bucket"),
    )
    return candidates.filter(can_meet_threshold(col("fewest_before"))).select(
        "doc_id", "bucket"
    )


def _build_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each text's ``shingles`` and a ``set_no``, which is non-deterministic until the result is materialised."""

    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_sets in map(minhash.shingle_sets, batches):
            yield RaggedArray(
                batch_sets.values.view(np.int64), batch_sets.offsets
            ).to_lists()

    shingle_sets = texts.select(
        "doc_id",
        make_text_udf(hash_shingles, "array<bigint>")("text").alias("shingles"),
    )
    n_shingles = size("shingles").cast("bigint")
    return shingle_sets.withColumns(
        {"set_no": monotonically_increasing_id(), "n_shingles": n_shingles}
    )


def _find_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each occurrence of a shared shingle, with ``from_here`` as its rank in the set by descending frequency.

    Occurrences are grouped into posting lists, so a shingle's count is joined once per block of sets, not once per set.
    """
    occurrences = shingle_sets.select("set_no", explode("shingles").alias("bucket"))
    counts = stage_as_parquet(
        occurrences.groupBy("bucket").count().filter(col("count") > 1), "shingle-counts"
    )
    block = pmod(
        xxhash64("set_no"), lit(shingle_sets.count() // ROWS_PER_SALT + 1)
    ).alias("block")
    postings = occurrences.groupBy("bucket", block).agg(
        collect_list("set_no").alias("set_nos")
    )
    postings_with_counts = lookup(
        postings, counts, "bucket", "inner", find_hot_keys(counts, "bucket")
    )
    shared_shingles = postings_with_counts.select(
        "bucket", "count", explode("set_nos").alias("set_no")
    )
    frequency_window = Window.partitionBy("set_no").orderBy(desc("count"), "bucket")
    return shared_shingles.select(
        "set_no",
        "bucket",
        row_number().over(frequency_window).cast("bigint").alias("from_here"),
    )
