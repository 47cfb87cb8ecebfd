"""Byte-level BPE vocabulary helpers and a per-word cache of tokenisation results."""

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from riskframe.llm.ragged import RaggedArray, to_python_list, is_space

# Pre-tokenisation regex for byte-level BPE. No token spans two pre-tokens. The letter, number and whitespace
# classes are placeholders because each regex engine supports a different Unicode version.
SPLIT_PATTERN = (
    " ?[{L}]+|'(?:s|t|re|ve|m|ll|d)| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Non-ASCII code points with the Unicode White_Space property.
UNICODE_SPACE_CODE_POINTS = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# Splitting this punctuation off the end of a word greatly reduces the number of distinct words.
TRAILING_PUNCTUATION = ".,;:!?)*%&$#"

# These limits keep each cache under 200 MB.
MAX_CACHE_WORDS = 1_000_000
MAX_CACHE_BYTES = 24 << 20


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def python_split_pattern() -> str:
    """Build ``SPLIT_PATTERN`` for the ``re`` module, using the ``tokenizers`` library's character classes."""
    return SPLIT_PATTERN.format(
        L=_get_char_class_ranges(r"\p{L}"),
        N=_get_char_class_ranges(r"\p{N}"),
        S=_get_char_class_ranges(r"\s"),
    )


def java_split_pattern() -> str:
    """Build ``SPLIT_PATTERN`` for Spark. Java scans ranges linearly, so only code points unassigned in Java use them."""
    letters, numbers = (
        rf"{char_class}[\p{{Cn}}&&[{_get_char_class_ranges(char_class)}]]"
        for char_class in (r"\p{L}", r"\p{N}")
    )
    return "(?U)" + SPLIT_PATTERN.format(L=letters, N=numbers, S=r"\s")


def _get_char_class_ranges(char_class: str) -> str:
    """Expand a character class, as defined by the ``tokenizers`` library, into ranges like ``a-z``."""
    # Higher Unicode planes contain only tags, variation selectors and private-use characters.
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x40000))))
    runs = Split(Regex(f"{char_class}+"), "removed", invert=True).pre_tokenize_str(
        characters
    )
    return "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)


def read_byte_level_tokenizer(path: str) -> str:
    """Return the contents of a ``tokenizers`` JSON file, raising ``ValueError`` unless it is plain byte-level BPE.

    The JSON is serialised with the job, so executors do not need access to the file.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    find_delimiter = re.compile(rf"[\s{TRAILING_PUNCTUATION}]").search
    added_tokens_supported = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or find_delimiter(token["content"])
        for token in config["added_tokens"]
    )
    if config["normalizer"] or not (
        is_plain_bpe and is_plain_byte_level and added_tokens_supported
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return tokenizer_json


def spaced_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts into words with their leading whitespace, returning dictionary indices and the distinct words.

    Splits occur only where whitespace follows non-whitespace or trailing punctuation follows a letter.
    ``SPLIT_PATTERN`` always splits there and has no lookbehind, so tokenising each word separately gives the same
    tokens as tokenising the whole text.
    """
    text_bytes = RaggedArray.from_bytes(texts)
    is_whitespace = is_space(text_bytes.values)
    is_letter = ((text_bytes.values | 0x20) >= ord("a")) & (
        (text_bytes.values | 0x20) <= ord("z")
    )
    is_punctuation = np.isin(
        text_bytes.values,
        np.frombuffer(TRAILING_PUNCTUATION.encode(), np.uint8),
        kind="sort",
    )
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~is_whitespace[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )

    after_multibyte = np.flatnonzero(is_boundary[1:] & (text_bytes.values >= 0x80)) + 1
    trailing_bytes = (
        text_bytes.values[after_multibyte - 2].astype(np.int64) << 8
        | text_bytes.values[after_multibyte - 1]
    )
    is_boundary[after_multibyte] = ~np.isin(
        trailing_bytes,
        [
            int.from_bytes(chr(code_point).encode()[-2:])
            for code_point in UNICODE_SPACE_CODE_POINTS
        ],
    )

    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = (
        RaggedArray(text_bytes.values, boundaries)
        .to_binary()
        .view(pa.large_string())
        .dictionary_encode()
    )
    return (
        RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, text_bytes.offsets)
        ),
        encoded.dictionary,
    )


class WordCache:
    """Caches the integers that ``compute`` returns for each word. The whole cache is cleared when it is full."""

    def __init__(
        self,
        compute: Callable[[pa.Array], RaggedArray],
        capacity: int = MAX_CACHE_WORDS,
    ):
        self._compute = compute
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._bytes = 0
        self._results = RaggedArray.from_lengths(np.empty(0, np.int32), [])

    def over(self, texts: pa.Array) -> RaggedArray:
        """Return the concatenated per-word results for each text, computing only the cache misses."""
        if len(self._rows) > self._capacity or self._bytes > MAX_CACHE_BYTES:
            self._forget()
        word_indices, distinct_words = spaced_words(texts)
        word_to_row = self._rows
        cached_results = self._results
        row_indices = np.array(
            [
                word_to_row.setdefault(word, len(word_to_row))
                for word in to_python_list(distinct_words)
            ],
            np.int64,
        )
        uncached_words = distinct_words.filter(row_indices >= len(cached_results))
        if len(uncached_words):
            new_results = self._compute(uncached_words)
            self._bytes += uncached_words.nbytes
            self._results = RaggedArray(
                np.concatenate(
                    [cached_results.values, new_results.values], dtype=np.int32
                ),
                np.concatenate(
                    [
                        cached_results.offsets,
                        cached_results.offsets[-1] + new_results.offsets[1:],
                    ]
                ),
            )
        word_results = self._results.take(row_indices).take(word_indices.values)
        return RaggedArray(
            word_results.values, word_results.offsets[word_indices.offsets]
        )


def make_worker_cache_getter(
    spark: SparkSession,
    compute_factory: Callable[[], Callable[[pa.Array], RaggedArray]],
) -> Callable[[], WordCache]:
    """Return a getter for the Python worker's cache, lazily initialised from ``compute_factory()``.

    A worker retains its copy of a broadcast value across tasks, so later tasks get cache hits for common words.
    The cache is only an optimisation, and a new worker starts with an empty one.
    """
    cache_broadcast = spark.sparkContext.broadcast([])

    def get_cache() -> WordCache:
        if not cache_broadcast.value:
            cache_broadcast.value.append(WordCache(compute_factory()))
        return cache_broadcast.value[0]

    return get_cache
