"""Exact token counts using vectorized BPE merges.

Each task stores a batch of pre-tokens as one ragged array of symbols. Each iteration merges the lowest-ranked pair
of every pre-token at once and drops the pre-tokens with no mergeable pair. Only the remaining symbols are counted;
the token ids of a text are never materialized. No shuffle is required.
"""

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.documents import make_text_udf, text_or_empty
from riskframe.llm.ragged import RaggedArray, to_python_list
from riskframe.llm.vocabulary import (
    WordCache,
    python_split_pattern,
    read_byte_level_tokenizer,
)

NO_MERGE = np.iinfo(np.int32).max


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, each text's token count for a byte-level BPE tokenizer, matching the ``tokenizers`` library.

    No BOS or EOS token is added; a special token appearing in a text counts as one token. Null and empty texts have
    0 tokens. Rows are processed independently, so null ids and duplicate rows are preserved and empty input gives
    empty output. Long texts are processed in full, with memory linear in their length.
    """
    counter = TokenCounter(json.loads(read_byte_level_tokenizer(tokenizer_path)))

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_cache = WordCache(counter.count_words)
        for texts in batches:
            tokens_per_word = word_cache.over(texts)
            yield pa.array(tokens_per_word.sums(tokens_per_word.values))

    return documents.withColumn(
        "n_tokens", make_text_udf(count_batch_tokens, "bigint")(text_or_empty())
    )


class TokenCounter:
    """Counts BPE tokens, storing the tokenizer's merges as sorted arrays for vectorized pair lookups."""

    def __init__(self, tokenizer: dict):
        vocab = tokenizer["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in tokenizer["model"]["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        order = np.argsort(pairs)
        # Append a sentinel greater than any pair so that searchsorted always returns a valid index.
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(order, NO_MERGE).astype(np.int32)
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._byte_ids = np.array([vocab[char] for char in _byte_alphabet()], np.int32)
        self._byte_ranks = self._ranks(self._byte_ids[:, None], self._byte_ids[None, :])
        self._specials = sorted(
            (token["content"] for token in tokenizer["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._split_pattern = python_split_pattern()

    def count_words(self, words: pa.Array) -> RaggedArray:
        """Return the token count of each word as a single-element sequence."""
        pre_tokenize = re.compile(self._split_pattern).findall
        special_pattern = re.compile("|".join(map(re.escape, self._specials)) or "(?!)")
        texts = to_python_list(words)
        pre_tokens = list(map(pre_tokenize, texts))
        counts = np.zeros(len(texts), np.int64)
        if special_pattern.search("".join(texts)):
            for index, parts in enumerate(map(special_pattern.split, texts)):
                pre_tokens[index] = [
                    pre_token for part in parts for pre_token in pre_tokenize(part)
                ]
                counts[index] = len(parts) - 1
        symbol_counts = self.surviving_symbols(
            RaggedArray.from_bytes(
                pa.array(list(chain(*pre_tokens)), pa.large_string())
            )
        )
        counts += RaggedArray.from_lengths(
            symbol_counts, list(map(len, pre_tokens))
        ).sums(symbol_counts)
        return RaggedArray(counts, np.arange(len(counts) + 1))

    def surviving_symbols(self, pre_tokens: RaggedArray) -> np.ndarray:
        """Return the number of symbols left in each non-empty byte sequence after applying all merges."""
        counts = pre_tokens.lengths
        active = np.arange(len(counts))
        lengths = counts.copy()
        symbols = self._byte_ids[pre_tokens.values]
        # Merge rank of the pair starting at each symbol.
        ranks = self._byte_ranks[pre_tokens.values, np.roll(pre_tokens.values, -1)]
        while len(active):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != NO_MERGE
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )

            symbols[merge_indices] = self._merged_ids[ranks[merge_indices]]
            keep_mask[merge_indices + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_indices] = True
            lengths -= np.add.reduceat(is_merged, ends - lengths, dtype=np.int64)
            counts[active] = lengths

            active = active[min_ranks != NO_MERGE]
            lengths = lengths[min_ranks != NO_MERGE]
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            is_merged = is_merged[keep_indices]
            stale_indices = np.flatnonzero(is_merged[:-1] | is_merged[1:])
            ranks[stale_indices] = self._ranks(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
        return counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], NO_MERGE
        )


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of consecutive start indices (as in ``aaaa``), beginning with the first."""
    is_run_start = np.diff(starts, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, starts, 0))
    return starts[(starts - run_start) & 1 == 0]


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if printable, else the next code point from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(0x100)
    ]
