"""Byte-level BPE encoding and decoding with Spark higher-order functions, using a ``.tiktoken`` rank file.

Each word starts as an array of byte token ids, and ``aggregate`` applies the merges iteratively: each step looks up
all adjacent pairs in a literal rank table and merges every occurrence of the lowest-ranked pair.

The most frequent words in the corpus are encoded once and cached in a size-bounded lexicon, where tasks look up
their token ids. The remaining rare words are encoded inline by the same expression. As a result, only word counts
are shuffled, never a document's words or token ids.
"""

import base64
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    col,
    concat,
    flatten,
    floor,
    get,
    least,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from riskframe.functions.columns import typed_literal
from riskframe.llm.documents import (
    bind,
    struct_array,
    make_text_udf,
    text_or_empty,
    temp_column_name,
)
from riskframe.llm.ragged import RaggedArray, to_python_list, text_slices
from riskframe.llm.vocabulary import java_split_pattern, spaced_words
from riskframe.workspace import stage_as_parquet

# Together, these limits keep the lexicon under 190 MB. With typical word lengths it uses a quarter of that.
MAX_LEXICON_WORDS = 1_000_000
MAX_LEXICON_WORD_BYTES = 32

_STEPS_PER_BLOCK = 256


class BpeVocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge priority."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = list(pieces)
        self._split_pattern = java_split_pattern()
        piece_ids = {piece: rank for rank, piece in enumerate(pieces)}
        self._byte_ids = [piece_ids[bytes([byte])] for byte in range(256)]
        pair_ranks = {
            _find_final_merge_pair(piece, piece_ids): rank
            for piece, rank in piece_ids.items()
            if len(piece) > 1
        }
        self._rank_map = _PairRankTable(pair_ranks)
        # Only a pair of identical token ids can overlap with itself.
        self._twin_ranks = [
            rank for (left, right), rank in pair_ranks.items() if left == right
        ]

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a vocabulary from a file with one base64-encoded piece and its zero-based rank per line."""
        pieces = {
            int(rank): piece
            for piece, rank in map(bytes.split, Path(path).read_bytes().splitlines())
        }
        return cls([base64.b64decode(pieces[rank]) for rank in range(len(pieces))])

    def ids_of(self, text: Column) -> Column:
        """Encode ``text`` as token ids, running BPE on every pre-token without caching."""
        return flatten(
            transform(regexp_extract_all(text, lit(self._split_pattern), 0), self._fold)
        )

    def _fold(self, pre_token: Column) -> Column:
        def merge(ids: Column, ranks: Column, min_rank: Column) -> Column:
            disjoint_merge = bind(
                _drop_overlapping_pairs(ranks, min_rank),
                lambda filtered: _merged(ids, filtered, min_rank),
            )
            merged = when(min_rank.isin(self._twin_ranks), disjoint_merge).otherwise(
                _merged(ids, ranks, min_rank)
            )
            return when(
                min_rank.isNull(), _build_merge_state(ids, done=True)
            ).otherwise(_build_merge_state(merged, done=False))

        def merge_lowest_ranked_pair(ids: Column) -> Column:
            pair_ranks = transform(
                ids, lambda left, i: self._rank_map.rank(left, get(ids, i + 1))
            )
            return bind(
                pair_ranks,
                lambda ranks: bind(
                    array_min(ranks), lambda min_rank: merge(ids, ranks, min_rank)
                ),
            )

        byte_array = split(F.decode(pre_token.cast("binary"), "ISO-8859-1"), "")
        byte_ids = transform(
            byte_array,
            lambda byte: get(
                typed_literal(self._byte_ids, "array<int>"), F.ascii(byte)
            ),
        )
        max_steps = least(octet_length(pre_token), lit(len(self.pieces)))
        return _iterate_until_done(
            _build_merge_state(byte_ids, done=False),
            max_steps,
            lambda state: merge_lowest_ranked_pair(state["ids"]),
        )["ids"]


class _PairRankTable:
    """A literal perfect hash table from token id pairs to merge ranks, avoiding Spark's linear-time map lookup.

    Uses row displacement (Tarjan and Yao, 1979): each left id's row is shifted until all its entries fit free slots.
    """

    def __init__(self, pair_ranks: Mapping[tuple[int, int], int]):
        rows = defaultdict(list)
        for left, right in pair_ranks:
            rows[left].append(right)
        self._displacements, occupied_mask = [0] * (max(rows, default=0) + 1), 0
        for left in sorted(rows, key=lambda left: -len(rows[left])):
            collision_mask = reduce(
                or_, (occupied_mask >> right for right in rows[left])
            )
            displacement = (~collision_mask & (collision_mask + 1)).bit_length() - 1
            self._displacements[left] = displacement
            occupied_mask |= sum(1 << right for right in rows[left]) << displacement

        self._lefts = [None] * occupied_mask.bit_length()
        self._ranks = [None] * occupied_mask.bit_length()
        for (left, right), rank in pair_ranks.items():
            slot = self._displacements[left] + right
            self._lefts[slot], self._ranks[slot] = left, rank

    def rank(self, left: Column, right: Column) -> Column:
        """Return the pair's merge rank, or null if the pair cannot be merged."""
        slot = get(typed_literal(self._displacements, "array<int>"), left) + right
        stored_left, rank = (
            get(typed_literal(table, "array<int>"), slot)
            for table in (self._lefts, self._ranks)
        )
        return when(stored_left == left, rank)


def encode(
    documents: DataFrame,
    vocabulary: BpeVocabulary,
    max_lexicon_words: int = MAX_LEXICON_WORDS,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, matching tiktoken without special tokens.

    Null or empty text yields an empty array. Null document ids and duplicate rows pass through, and empty input
    produces empty output. When identical pairs overlap, the leftmost merges first. Cost is linear in text length,
    and a very long word takes one pass per distinct merge. ``max_lexicon_words`` affects only performance. Letters
    and numbers newer than the JVM's Unicode version are still classified correctly.
    """
    frequent_words_df = _get_most_frequent_words(documents, max_lexicon_words)
    lexicon = frequent_words_df.select(
        "word", vocabulary.ids_of(col("word")).alias("ids")
    ).toArrow()
    lexicon_broadcast = documents.sparkSession.sparkContext.broadcast(lexicon)

    def lookup_cached_ids(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon_index = _build_lexicon_index(lexicon_broadcast.value)
        for words, distinct_words in map(spaced_words, slices):
            yield _split_on_unknown_words(
                words, distinct_words, _lookup_token_ids(distinct_words, *lexicon_index)
            )

    def append_encoded_word(cached_ids: Column, word: Column) -> Column:
        return when(word.isNull(), cached_ids).otherwise(
            concat(cached_ids, vocabulary.ids_of(word))
        )

    lookup_col = temp_column_name()
    lookup_udf = make_text_udf(
        lookup_cached_ids, "runs array<array<int>>, rare_words array<string>"
    )
    ids = flatten(
        zip_with(
            col(lookup_col)["runs"], col(lookup_col)["rare_words"], append_encoded_word
        )
    )
    return (
        documents.withColumn(lookup_col, lookup_udf(text_or_empty()))
        .withColumn("ids", ids)
        .drop(lookup_col)
    )


def decode(ids: Column | str, vocabulary: BpeVocabulary) -> Column:
    """Decode token ids to bytes. A null array returns null, and a null or unknown id decodes to U+FFFD."""
    return _concat_token_bytes(ids, vocabulary.pieces)


def pack_as_uint32(ids: Column | str, vocabulary: BpeVocabulary) -> Column:
    """Pack the vocabulary's token ids into one binary value of little-endian unsigned 32-bit integers."""
    return _concat_token_bytes(
        ids, [rank.to_bytes(4, "little") for rank in range(len(vocabulary.pieces))]
    )


def _concat_token_bytes(ids: Column | str, pieces: Sequence[bytes]) -> Column:
    """Concatenate token bytes via strings, since only strings can be joined in one pass. The casts are lossless."""
    table = typed_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    ).cast("array<string>")
    joined = array_join(
        transform(ids, lambda rank: get(table, rank)), "", "\N{REPLACEMENT CHARACTER}"
    )
    return joined.cast("binary")


def _find_final_merge_pair(
    piece: bytes, piece_ids: Mapping[bytes, int]
) -> tuple[int, int]:
    """Return the two ids left after applying lower-ranked merges to ``piece``. No other pair forms it in any word."""
    parts = [bytes([byte]) for byte in piece]
    while len(parts) > 2:
        ranks = [
            piece_ids.get(left + right, len(piece_ids))
            for left, right in pairwise(parts)
        ]
        if min(ranks) >= piece_ids[piece]:
            raise ValueError(
                f"The piece {piece!r} does not arise from two of lower rank."
            )
        i = ranks.index(min(ranks))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return piece_ids[parts[0]], piece_ids[parts[1]]


def _merged(ids: Column, ranks: Column, min_rank: Column) -> Column:
    """Replace each pair of rank ``min_rank`` with that id. ``ranks[i]`` is the rank of the pair starting at ``i``."""
    replaced_ids = zip_with(
        ids,
        ranks,
        lambda token_id, rank: when(rank == min_rank, min_rank).otherwise(token_id),
    )
    return F.filter(replaced_ids, lambda _, i: ~get(ranks, i - 1).eqNullSafe(min_rank))


def _drop_overlapping_pairs(ranks: Column, min_rank: Column) -> Column:
    """Keep every other pair in each run of overlapping ``min_rank`` pairs, starting with the first."""
    mask = array_join(
        transform(ranks, lambda rank: when(rank == min_rank, "x").otherwise("-")), ""
    )
    return transform(
        split(replace(mask, lit("xx"), lit("x-")), ""),
        lambda flag: when(flag == "x", min_rank),
    )


def _iterate_until_done(
    initial_state: Column, max_steps: Column, step_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``step_fn`` until the state is done.

    ``aggregate`` cannot exit early and copies its state even on no-op steps, so those steps are skipped in blocks.
    """

    def run_steps(
        steps: Column, start_state: Column, update_fn: Callable[[Column], Column]
    ) -> Column:
        return aggregate(
            steps,
            start_state,
            lambda state, _: when(state["done"], state).otherwise(update_fn(state)),
        )

    block_steps = sequence(lit(1), least(max_steps, lit(_STEPS_PER_BLOCK)))
    block_starts = sequence(lit(1), max_steps, lit(_STEPS_PER_BLOCK))
    return run_steps(
        block_starts,
        initial_state,
        lambda state: run_steps(block_steps, state, step_fn),
    )


def _build_merge_state(ids: Column, done: bool) -> Column:
    return struct(ids.alias("ids"), lit(done).alias("done"))


def _get_most_frequent_words(documents: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent words."""
    counts_df = stage_as_parquet(
        documents.select(text_or_empty())
        .mapInArrow(_count_words, "word string, count bigint")
        .filter(octet_length("word") <= MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(floor(8 * log2(F.sum("count"))).alias("level")),
        "word-counts",
    )
    # With eight frequency buckets per doubling of the count, at most 512 rows are collected.
    total_words = 0
    for level, n_words in sorted(
        counts_df.groupBy("level").count().collect(), reverse=True
    ):
        total_words += n_words
        if total_words > limit:
            return counts_df.filter(col("level") > level)
    return counts_df


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, distinct_words in (
        spaced_words(batch[0][rows])
        for batch in batches
        for rows in text_slices(batch[0])
    ):
        yield pa.record_batch(
            {
                "word": distinct_words.cast(pa.string()),
                "count": np.bincount(words.values),
            }
        )


def _build_lexicon_index(
    lexicon: pa.Table,
) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Index the lexicon for binary search, avoiding a hash table. Return sorted hashes, row indices, words and ids."""
    # Append a sentinel entry with no token ids to represent unknown words.
    words, ids = (
        pa.concat_arrays([*column.chunks, pa.array([sentinel], column.type)])
        for column, sentinel in ((lexicon["word"], ""), (lexicon["ids"], []))
    )
    hashes = np.concatenate(
        [*map(_hash_words, lexicon["word"].chunks), _hash_words(words[-1:])]
    )
    row_indices = np.argsort(hashes).astype(np.int32)
    return hashes[row_indices], row_indices, words, ids


def _lookup_token_ids(
    query_words: pa.Array,
    hashes: np.ndarray,
    row_indices: np.ndarray,
    words: pa.Array,
    ids: pa.Array,
) -> RaggedArray:
    """Look up each query word's token ids, returning an empty list on a lexicon miss or hash collision."""
    candidates = row_indices.take(
        np.searchsorted(hashes, _hash_words(query_words)), mode="clip"
    )
    is_known = np.asarray(pc.equal(words.take(candidates), query_words), bool)
    return RaggedArray.from_lists(
        ids.take(np.where(is_known, candidates, len(ids) - 1))
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(words.cast(pa.large_binary()))),
        np.uint64,
    )


def _split_on_unknown_words(
    words: RaggedArray, distinct_words: pa.Array, distinct_ids: RaggedArray
) -> pa.Array:
    """Split each text into its unknown words and the runs of cached token ids before, between and after them."""
    ids = distinct_ids.take(words.values)
    rare_indices = np.flatnonzero(ids.lengths == 0)
    rare_offsets = np.searchsorted(rare_indices, words.offsets).astype(np.int32)
    runs = RaggedArray(
        ids.values, ids.offsets[np.sort(np.concatenate([rare_indices, words.offsets]))]
    )
    return struct_array(
        runs=pa.ListArray.from_arrays(
            rare_offsets + np.arange(len(rare_offsets), dtype=np.int32), runs.to_lists()
        ),
        rare_words=pa.ListArray.from_arrays(
            rare_offsets,
            distinct_words.take(words.values[rare_indices]).cast(pa.string()),
        ),
    )
