"""Word, symbol and repetition counts for per-document quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskframe.llm.documents import (
    struct_array,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from riskframe.llm.ragged import RaggedArray, to_python_list, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_text_statistics(
    documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add the ``STATISTICS`` columns and ``base_failed``, which flags texts that are too short or too repetitive.

    Words are split on ASCII whitespace and ``word_chars`` counts their code points. ``n_symbols`` counts the
    ``SYMBOLS``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by any repeated trigram, including its first occurrence.

    Null and empty texts have all counts 0 and therefore fail. Rows are processed independently, without a shuffle:
    null ids and duplicate rows are preserved, and empty input gives empty output. Texts are processed in full, with
    time and memory linear in their length.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    statistics_udf = make_text_udf(
        lambda batches: map(text_statistics, batches), schema
    )
    with_stats = with_struct_fields(documents, statistics_udf(text_or_empty()))
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return with_stats.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )


def text_statistics(texts: pa.Array) -> pa.Array:
    """Compute the ``STATISTICS`` for a batch of texts on an executor."""
    text_bytes = RaggedArray.from_bytes(texts)
    words, distinct_words = split_words(texts)
    return struct_array(
        n_words=words.lengths,
        word_chars=words.sums(
            pc.utf8_length(distinct_words.view(pa.large_string())).to_numpy()[
                words.values
            ]
        ),
        n_symbols=text_bytes.sums(
            np.isin(text_bytes.values, np.frombuffer(SYMBOLS, np.uint8), kind="sort")
        ),
        n_dup_lines=pa.array(
            map(_count_duplicate_lines, to_python_list(text_bytes.to_binary())),
            pa.int64(),
        ),
        n_repeat_words=words.sums(_flag_repeated_ngram_words(words)),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _flag_repeated_ngram_words(words: RaggedArray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    N-grams get collision-free ids by dictionary-encoding one word at a time, starting from the text's row index.
    """
    row_ids = words.owners()
    end_row_ids = row_ids[REPEAT_WINDOW - 1 :]
    starts = np.flatnonzero(row_ids[: len(end_row_ids)] == end_row_ids)
    ngram_ids = row_ids[starts]
    for offset in range(REPEAT_WINDOW):
        packed_keys = pa.array(ngram_ids << 32 | words.values[starts + offset])
        ngram_ids = packed_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(row_ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated
