"""Group near-duplicate documents using b-bit MinHash and locality-sensitive hashing (LSH).

Documents that share an LSH band are candidates. Candidates are filtered by their packed signatures, and every match
is verified on the full shingle sets. Buckets are never truncated or expanded into all pairs. Instead, the number of
comparisons is reduced in stages:

1. Deduplicate documents with identical shingle sets.
2. Compare each candidate with its *centre*: the most connected document in any of its buckets. Candidates that match
   are connected through the centre and need not be compared with each other. This resolves a duplicate group of any
   size with one comparison per member.
3. Split *oversized* buckets, in which many documents remain unresolved, as when different texts share a long passage.
   Their members are re-bucketed by their rarest shingles (prefix filtering, which loses no matches), and step 2 is
   repeated.
4. Compare the remaining candidates with all other members of their buckets, in tiles of bounded size distributed
   across the cluster. Each tile skips pairs it has already connected and returns only a spanning forest. The cost of
   this step grows with the number of documents that still do not match their centre, times the size of their buckets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from riskframe.llm.documents import make_text_udf, text_or_empty
from riskframe.llm.minhash import SKETCH_FIELDS, MinHash
from riskframe.llm.prefix_filter import build_rare_shingle_buckets
from riskframe.llm.ragged import RaggedArray, text_slices
from riskframe.operators.components import connected_components
from riskframe.operators.joins import broadcast_if_small, find_hot_keys, lookup
from riskframe.workspace import stage_as_parquet

# A tile compares two cells. When sizing cells, a document is weighted by its shingle count in thousands, rounded up.
DOCUMENTS_PER_CELL = 200
_SHINGLES_PER_DOCUMENT = 1000
# Distributed graph contraction runs until at most this many edges remain.
_MAX_LOCAL_EDGES = 5000


def near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    cell_size: int = DOCUMENTS_PER_CELL,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``documents``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. ``component_id`` is the minimum id in the document's
    connected component, and the document with that id is marked ``kept``. The similarity threshold is inclusive.

    Null, empty or blank texts have no shingles and match nothing. Long texts are sketched and verified without
    truncation. Rows that share an id are treated as one document, which can match on any of their texts. Rows with a
    null id are excluded from matching: they have no component and are kept. Other columns are ignored, and empty
    input produces empty output.

    If ``among`` is given, only documents whose ``doc_id`` appears in it are grouped and returned. The filter is
    applied after sketching, so that the join shuffles sketches instead of texts.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    sketch_udf = make_text_udf(
        lambda slices: map(minhash.sketches, slices), SKETCH_FIELDS
    )
    sketches = texts.select("doc_id", sketch_udf("text").alias("own")).select(
        "doc_id", "own.*"
    )
    sketches = stage_as_parquet(
        sketches if among is None else sketches.join(among, "doc_id", "semi"),
        "sketches",
    )

    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    shared_fields = (
        first(name).alias(name) for name in ("n_shingles", "bands", "signature")
    )
    distinct_sets = stage_as_parquet(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("count"), *shared_fields
        ),
        "shingle-sets",
    )
    canonical_ids = distinct_sets.filter(col("count") > 1).select(
        "digest", col("doc_id").alias("original")
    )
    exact_duplicates = lookup(
        valid_sketches.select("doc_id", "digest"),
        canonical_ids,
        "digest",
        "inner",
        find_hot_keys(distinct_sets, "digest"),
    )

    edges = (
        exact_duplicates.select("doc_id", "original")
        .toDF("a", "b")
        .union(_find_duplicate_edges(distinct_sets, texts, minhash, cell_size))
    )
    component_id = coalesce("least", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    labelled = sketches.join(_find_connected_components(edges), "doc_id", "left")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all their columns, deduplicated on id and text."""
    duplicate_ids = (
        near_duplicates(documents, minhash).filter(~col("kept")).select("doc_id")
    )
    return (
        documents.join(duplicate_ids, "doc_id", "anti")
        .dropDuplicates(["doc_id", "text"])
        .to(documents.schema)
    )


def _find_duplicate_edges(
    distinct_sets: DataFrame, texts: DataFrame, minhash: MinHash, cell_size: int
) -> DataFrame:
    """Return enough verified edges ``(a, b)`` between distinct shingle sets to preserve the connected components."""
    members, hot_buckets = _find_shared_buckets(
        distinct_sets.select("doc_id", explode("bands").alias("bucket"))
    )
    centres = stage_as_parquet(_select_bucket_centres(members, hot_buckets), "centres")
    candidate_texts = texts.join(
        broadcast_if_small(centres.select("doc_id")), "doc_id", "semi"
    ).distinct()
    candidates = stage_as_parquet(
        centres.join(candidate_texts, "doc_id").join(
            distinct_sets.drop("digest", "count"), "doc_id"
        ),
        "candidates",
    )
    match_results = stage_as_parquet(
        _compare_to_centres(candidates, minhash), "centre-verdicts"
    )

    oversized_buckets = stage_as_parquet(
        _find_oversized_buckets(members, match_results, cell_size), "crowded-buckets"
    )
    if not oversized_buckets.isEmpty():
        flagged_members = lookup(members, oversized_buckets, "bucket", hot=hot_buckets)
        members = _split_oversized_buckets(flagged_members, candidates, minhash)
        hot_buckets = find_hot_keys(
            members.select("bucket", "count").distinct(), "bucket"
        )
        candidates = stage_as_parquet(
            _select_bucket_centres(members, hot_buckets).join(
                candidates.drop("centre"), "doc_id"
            ),
            "candidates",
        )
        match_results = stage_as_parquet(
            _compare_to_centres(candidates, minhash), "centre-verdicts"
        )

    tile_assignments = _tile_visits(
        members, _assign_cells(match_results, cell_size), hot_buckets
    )
    candidate_data = candidates.select("doc_id", "text", "bands", "signature")

    def build_forest(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(tile, minhash)

    tile_edges = (
        tile_assignments.join(candidate_data, "doc_id")
        .groupBy("tile")
        .applyInArrow(build_forest, "a bigint, b bigint")
    )
    return tile_edges.union(
        match_results.filter("party.joined").select("doc_id", "party.centre")
    )


def _find_shared_buckets(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the entries of multi-entry buckets, each with its bucket's ``count``, and the hot bucket keys."""
    buckets = stage_as_parquet(
        entries.groupBy("bucket").count().filter(col("count") > 1), "buckets"
    )
    hot_buckets = find_hot_keys(buckets, "bucket")
    return (
        stage_as_parquet(
            lookup(entries, buckets, "bucket", "inner", hot_buckets), "bucket-members"
        ),
        hot_buckets,
    )


def _find_oversized_buckets(
    members: DataFrame, match_results: DataFrame, cell_size: int
) -> DataFrame:
    """Return the buckets with more than ``cell_size`` unresolved documents.

    The ``unsettled`` column counts the documents outside the bucket's largest group that matches a single centre.
    """
    group_counts = (
        members.filter(col("count") > cell_size)
        .join(match_results, "doc_id")
        .groupBy("bucket", "party")
        .count()
    )
    unresolved_count = F.sum("count") - F.max(
        when(col("party.joined"), col("count")).otherwise(0)
    )
    return (
        group_counts.groupBy("bucket")
        .agg(unresolved_count.alias("unsettled"))
        .filter(col("unsettled") > cell_size)
    )


def _split_oversized_buckets(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Replace the oversized buckets in ``members`` (non-null ``unsettled``) with rare-shingle buckets."""
    is_oversized = col("unsettled").isNotNull()
    docs_to_rebucket = candidates.join(
        members.filter(is_oversized).select("doc_id").distinct(), "doc_id", "semi"
    )
    rebucketed_members, _ = _find_shared_buckets(
        build_rare_shingle_buckets(docs_to_rebucket, minhash)
    )
    return stage_as_parquet(
        members.filter(~is_oversized).drop("unsettled").unionByName(rebucketed_members),
        "bucket-members",
    )


def _select_bucket_centres(members: DataFrame, hot_buckets: DataFrame) -> DataFrame:
    """Select each document's centre: the top-ranked document in any of its buckets.

    The document with the largest total bucket size ranks first, as it is the most likely original of a group. Ties
    are broken by the lowest id.
    """
    doc_ranks = members.groupBy("doc_id").agg(
        struct((-F.sum("count")).alias("order"), "doc_id").alias("standing")
    )
    bucket_centres = (
        members.join(doc_ranks, "doc_id")
        .groupBy("bucket")
        .agg(F.min("standing").alias("leader"))
    )
    members_with_centres = lookup(
        members, bucket_centres, "bucket", "inner", hot_buckets
    )
    return members_with_centres.groupBy("doc_id").agg(
        F.min("leader")["doc_id"].alias("centre")
    )


def _compare_to_centres(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare each candidate with its centre and return its group key, ``party``.

    The key is a struct of the ``centre`` and whether the candidate matches it (``joined``). A centre matches itself.
    """

    def verify_matches(texts: pa.Array, centre_texts: pa.Array) -> pa.Array:
        matches = []
        for rows in text_slices(texts, centre_texts):
            doc_shingles = minhash.shingle_sets(texts[rows])
            centre_shingles = minhash.shingle_sets(centre_texts[rows])
            intersection_sizes = np.fromiter(
                map(
                    len,
                    map(
                        partial(np.intersect1d, assume_unique=True),
                        doc_shingles,
                        centre_shingles,
                    ),
                ),
                np.int64,
            )
            matches += minhash.is_link(
                intersection_sizes, doc_shingles.lengths, centre_shingles.lengths
            ).tolist()
        return pa.array(matches, pa.bool_())

    centres = candidates.select("doc_id", "text", "signature").toDF(
        "centre", "centre_text", "centre_signature"
    )
    pairs = lookup(candidates.drop("bands"), centres, "centre", "inner")
    is_centre = col("doc_id") == col("centre")
    is_likely_match = ~is_centre & (
        minhash.similarity("signature", "centre_signature") >= minhash.least_estimate
    )
    texts = (
        when(is_likely_match, col(name)).otherwise("")
        for name in ("text", "centre_text")
    )
    compared_pairs = pairs.withColumn(
        "joined", is_centre | arrow_udf(verify_matches, "boolean")(*texts)
    )
    return compared_pairs.groupBy("doc_id", "centre").agg(
        struct("centre", F.max("joined").alias("joined")).alias("party"),
        F.sum("n_shingles").alias("n_shingles"),
    )


def _assign_cells(match_results: DataFrame, cell_size: int) -> DataFrame:
    """Hash-partition each ``party`` group into ``n_cells`` cells of about ``cell_size`` weighted documents."""
    weight = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_DOCUMENT))
    n_cells = least(ceil(weight / cell_size), count("*"))
    group_sizes = match_results.groupBy("party").agg(
        n_cells.alias("n_cells"), count("*").alias("count")
    )
    with_group_sizes = lookup(
        match_results,
        group_sizes,
        "party",
        "inner",
        find_hot_keys(group_sizes, "party"),
    )
    return with_group_sizes.select(
        "doc_id", "party", "n_cells", pmod(xxhash64("doc_id"), "n_cells").alias("cell")
    )


def _tile_visits(
    members: DataFrame, cells: DataFrame, hot_buckets: DataFrame
) -> DataFrame:
    """Assign each document to tiles by pairing its cell with every cell of each group it shares a bucket with."""
    member_cells = stage_as_parquet(
        members.select("bucket", "doc_id").join(cells, "doc_id"), "placed-members"
    )
    bucket_groups = (
        member_cells.select("bucket", "party", "n_cells")
        .distinct()
        .toDF("bucket", "other_party", "other_cells")
    )
    cell_pairs = (
        lookup(member_cells, bucket_groups, "bucket", "inner", hot_buckets)
        .filter((col("party") != col("other_party")) | ~col("party.joined"))
        .select("doc_id", "party", "cell", "other_party", "other_cells")
        .distinct()
        .withColumn("other_cell", explode(sequence(lit(0), col("other_cells") - 1)))
    )
    cell_key = struct("party", "cell")
    other_cell_key = struct(
        col("other_party").alias("party"), col("other_cell").alias("cell")
    )
    return cell_pairs.select(
        "doc_id",
        to_json(
            array(least(cell_key, other_cell_key), greatest(cell_key, other_cell_key))
        ).alias("tile"),
        (cell_key <= other_cell_key).alias("on_left"),
        (cell_key >= other_cell_key).alias("on_right"),
    )


def _build_spanning_forest(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return a spanning forest of the verified edges between the left and right sides of a tile."""
    ids, on_left, on_right = (
        tile[name].to_numpy() for name in ("doc_id", "on_left", "on_right")
    )
    bands, signatures = (
        tile[name].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        for name in ("bands", "signature")
    )
    shingle_hashes = minhash.shingle_sets(tile["text"].combine_chunks())
    unique_hashes, shingle_ids = np.unique(shingle_hashes.values, return_inverse=True)
    shingle_sets = RaggedArray(shingle_ids, shingle_hashes.offsets)
    sizes = shingle_hashes.lengths

    components = np.arange(len(ids))
    in_left_set = np.zeros(len(unique_hashes), bool)
    edges = []
    for left in np.flatnonzero(on_left):
        candidates = np.flatnonzero(on_right & (components != components[left]))
        candidates = candidates[(candidates > left) | ~on_left[candidates]]
        candidates = candidates[(bands[candidates] == bands[left]).any(axis=1)]
        candidates = candidates[
            minhash.similarities(signatures[left], signatures[candidates])
            >= minhash.least_estimate
        ]
        if not len(candidates):
            continue
        candidate_sets = shingle_sets.take(candidates)
        in_left_set[shingle_sets[left]] = True
        intersection_sizes = candidate_sets.sums(in_left_set[candidate_sets.values])
        in_left_set[shingle_sets[left]] = False
        for right in candidates[
            minhash.is_link(intersection_sizes, sizes[left], sizes[candidates])
        ]:
            if components[right] != components[left]:
                components[components == components[right]] = components[left]
                edges.append((ids[left], ids[right]))
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _find_connected_components(edges: DataFrame) -> DataFrame:
    labels = stage_as_parquet(
        connected_components(edges, _MAX_LOCAL_EDGES), "components"
    )
    components = labels.groupBy("component").agg(
        F.min("vertex").alias("least"), count("*").alias("count")
    )
    labels_with_min_id = lookup(
        labels, components, "component", "inner", find_hot_keys(components, "component")
    )
    return labels_with_min_id.select(col("vertex").alias("doc_id"), "least")
