"""Learn a language-agnostic lexicon of words and stems that indicate toxic examples.

Spark counts every term and shortlists those that are much more frequent in toxic texts. Terms are then selected
greedily from the shortlist by their marginal coverage of toxic texts that earlier terms do not cover. A rare word
therefore gets no credit just for co-occurring with an insult or appearing in a heavily duplicated toxic text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    col,
    concat,
    count_if,
    desc,
    explode,
    left,
    lit,
    log,
    size,
    when,
)

from riskframe.llm.documents import make_text_udf
from riskframe.llm.toxicity_features import distinct_forms, seed_words
from riskframe.workspace import stage_as_parquet

STEM_LENGTHS = range(3, 9)
MAX_WORD_LENGTH = 40
SHORTLIST_SIZE = 2000
# Minimum toxic-to-clean frequency ratio and minimum evidence (in nats) required to select a term.
MIN_RATIO = 8
MIN_EVIDENCE = 12
# Cap on the number of matching words counted for a single text.
MAX_HITS = 3


class TermEvidence:
    """Shortlisted term statistics for ``examples`` with ``text``, a 0/1 ``label``, ``fold`` and a unique ``example`` id.

    At most one count per shortlisted term and toxic example is collected to the driver.
    """

    def __init__(self, examples: DataFrame, n_folds: int):
        def extract_word_forms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(distinct_forms, batches)

        words_df = stage_as_parquet(
            examples.withColumn(
                "text", make_text_udf(extract_word_forms, "array<string>")("text")
            ),
            "example-words",
        )
        occurrences_df = words_df.withColumn("word", explode("text")).filter(
            F.length("word").between(1, MAX_WORD_LENGTH)
        )
        seed_count = size(array_intersect("text", lit(seed_words())))
        example_stats = (
            words_df.select("example", "label", "fold", size("text"), seed_count)
            .orderBy("example")
            .toArrow()
        )
        example_ids, labels, self._folds, n_words, n_seeds = (
            column.to_numpy() for column in example_stats.columns
        )
        self._unexplained = 0.5 ** np.minimum(n_seeds, MAX_HITS)
        self._words = np.zeros((2, n_folds))
        np.add.at(self._words, (labels, self._folds), n_words)

        shortlist = _shortlist_terms(occurrences_df, n_folds, *self._words.sum(axis=1))
        self._terms = [row[0] for row in shortlist]
        self._uses = np.array([row[1:] for row in shortlist]).reshape(-1, 2, n_folds)
        postings = (
            occurrences_df.filter(col("label") == 1)
            .select(
                explode(_expand_word_to_terms(col("word"))).alias("term"), "example"
            )
            .filter(col("term").isin(self._terms))
            .groupBy("term", "example")
            .count()
            .toArrow()
            .sort_by([("term", "ascending"), ("example", "ascending")])
        )
        term_to_index = {term: index for index, term in enumerate(self._terms)}
        self._posted_terms = np.array(
            [term_to_index[term] for term in postings["term"].to_pylist()], np.int64
        )
        self._posted_examples = np.searchsorted(
            example_ids, postings["example"].to_numpy()
        )
        self._posted_hits = np.minimum(postings["count"].to_numpy(), MAX_HITS)

    def lexicon(self, without_fold: int | None = None) -> tuple[str, ...]:
        """Greedily select the terms supported by the examples, optionally holding out one fold."""
        fold_mask = np.arange(self._words.shape[1]) != without_fold
        clean_counts, toxic_counts = self._uses[:, :, fold_mask].sum(axis=2).T
        ratio = _smoothed_frequency_ratio(
            clean_counts, toxic_counts, *self._words[:, fold_mask].sum(axis=1)
        )
        term_weights = np.log(ratio, where=ratio >= MIN_RATIO, out=np.zeros(len(ratio)))
        posting_mask = fold_mask[self._folds[self._posted_examples]]
        term_indices = self._posted_terms[posting_mask]
        example_indices = self._posted_examples[posting_mask]
        hits = self._posted_hits[posting_mask]
        term_weights[np.bincount(term_indices, minlength=len(term_weights)) < 2] = 0

        example_weights = self._unexplained.copy()
        selected_terms = []
        while term_weights.any():
            evidence = term_weights * np.bincount(
                term_indices, example_weights[example_indices] * hits, len(term_weights)
            )
            best_index = int(evidence.argmax())
            if evidence[best_index] < MIN_EVIDENCE:
                break
            selected_terms.append(self._terms[best_index])
            example_weights[example_indices[term_indices == best_index]] *= (
                0.5 ** hits[term_indices == best_index]
            )
            term_weights[
                [_terms_overlap(term, selected_terms[-1]) for term in self._terms]
            ] = 0
        return tuple(selected_terms)


def _shortlist_terms(
    occurrences_df: DataFrame,
    n_folds: int,
    total_clean_words: float,
    total_toxic_words: float,
) -> list[tuple]:
    """Return the top candidate terms, each followed by its per-fold clean counts and then its per-fold toxic counts."""
    count_columns = {
        f"uses_{label}_{fold}": (label, fold)
        for label in (0, 1)
        for fold in range(n_folds)
    }
    conditions = {
        name: (col("label") == label) & (col("fold") == fold)
        for name, (label, fold) in count_columns.items()
    }
    word_counts_df = occurrences_df.groupBy("word").agg(
        *(count_if(conditions[name]).alias(name) for name in count_columns)
    )
    term_counts_df = (
        word_counts_df.withColumn("term", explode(_expand_word_to_terms(col("word"))))
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    clean_count, toxic_count = (
        sum(col(name) for name in count_columns if count_columns[name][0] == label)
        for label in (0, 1)
    )
    ratio = _smoothed_frequency_ratio(
        clean_count, toxic_count, float(total_clean_words), float(total_toxic_words)
    )
    candidates_df = term_counts_df.filter((ratio >= MIN_RATIO) & (toxic_count > 1))
    return (
        candidates_df.orderBy(desc(toxic_count * log(ratio)), "term")
        .limit(SHORTLIST_SIZE)
        .collect()
    )


def _smoothed_frequency_ratio(
    clean_count, toxic_count, total_clean_words: float, total_toxic_words: float
):
    return (
        toxic_count
        / (clean_count + 1)
        * ((total_clean_words + 1) / (total_toxic_words + 1))
    )


def _expand_word_to_terms(word: Column) -> Column:
    stems = (
        when(F.length(word) > length, concat(left(word, lit(length)), lit("*")))
        for length in STEM_LENGTHS
    )
    return array_compact(array(word, *stems))


def _terms_overlap(term: str, other: str) -> bool:
    """Return whether either term matches every word that the other matches."""
    return term == other or any(
        a.endswith("*") and b.startswith(a[:-1])
        for a, b in ((term, other), (other, term))
    )
