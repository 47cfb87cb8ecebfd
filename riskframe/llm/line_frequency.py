"""Remove boilerplate lines, such as menus and footers, that appear in many documents from the same host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskframe.functions.columns import with_columns_evaluated_once, nulls_last_sort_key
from riskframe.llm.documents import bind, row_key, text_or_empty, temp_column_name
from riskframe.llm.near_duplicates import near_duplicates
from riskframe.llm.text_statistics import with_text_statistics
from riskframe.operators.joins import find_hot_keys, lookup
from riskframe.workspace import stage_as_parquet


def evaluate_quality(documents_df: DataFrame) -> DataFrame:
    """Apply ``with_text_statistics`` and then ``remove_frequent_lines``, flagging rows that pass both as ``kept``."""
    cleaned_df = remove_frequent_lines(with_text_statistics(documents_df))
    return cleaned_df.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def remove_frequent_lines(
    documents_df: DataFrame,
    host_col: str = "source",
    max_documents: int = 4,
    max_share: float = 0.005,
    min_remaining: float = 0.3,
    threshold_cap: int = 6,
) -> DataFrame:
    """Remove frequent lines from ``text`` and add ``n_lines_removed``, ``n_chars_removed`` and ``depleted``.

    Lines are compared on their alphanumeric content, ignoring case and digit values. A line is frequent if it occurs
    in more than ``max_documents`` of its host's documents, and also exceeds either the fraction ``max_share`` or the
    absolute count ``threshold_cap``. Documents are counted by distinct text, so exact duplicates count once and cannot
    cause each other's lines to be removed. A document is flagged ``depleted``, and should be rejected, if the fraction
    of its characters that remain is below ``min_remaining``.

    Near-duplicates, as grouped by ``near_duplicates``, are protected too. A line that is no longer frequent when each
    group counts as one document is treated as content. It is retained in the group's lowest-id document on that host
    and in its exact duplicates. Other members lose such lines only if that makes them ``depleted``, so that none
    passes the filter as a fragment.

    All rows are returned, including those with a null id. Null hosts are treated as a single host. Lines with no
    alphanumeric characters are always retained. Null or empty text is unchanged and not flagged ``depleted``, long
    texts are not truncated, and empty input gives empty output.

    Counting shuffles only hashes, after partial aggregation, and hot line and host keys are salted. Only texts that
    contain a frequent line are checked for near-duplicates, and only candidate matches are staged. All texts are
    shuffled in the candidate join and the final join, unless the other side is small enough to broadcast.
    """
    text = text_or_empty()
    key = row_key(col(host_col), text)
    lines_df = stage_as_parquet(
        _explode_and_hash_lines(documents_df, key, col(host_col)), "lines"
    )
    frequent_df = stage_as_parquet(
        _find_frequent_lines(lines_df, max_documents, max_share, threshold_cap),
        "frequent-lines",
    )
    hot_lines_df = find_hot_keys(frequent_df, "line")
    matches_df = stage_as_parquet(
        lookup(
            lines_df, frequent_df.drop("count"), "line", "inner", hot_lines_df
        ).distinct(),
        "found-lines",
    )
    groups_df = stage_as_parquet(
        _group_near_duplicates(
            documents_df.select(key.alias("document"), "text"), matches_df
        ),
        "near-copies",
    )

    key_col = temp_column_name()
    line_numbers_col = temp_column_name()
    n_chars_col = temp_column_name()
    removals_df = stage_as_parquet(
        _find_lines_to_remove(
            matches_df.join(groups_df, "document"), hot_lines_df, min_remaining
        ),
        "removals",
    )
    removals_df = removals_df.toDF(key_col, line_numbers_col, n_chars_col)
    n_chars_removed = coalesce(n_chars_col, lit(0))
    output_columns = {
        "text": when(col(line_numbers_col).isNull(), col("text")).otherwise(
            _remove_lines(text, col(line_numbers_col))
        ),
        "n_lines_removed": coalesce(array_size(line_numbers_col), lit(0)).cast(
            "bigint"
        ),
        "n_chars_removed": n_chars_removed,
        "depleted": length(text) - n_chars_removed < min_remaining * length(text),
    }
    return (
        documents_df.join(removals_df, key == col(key_col), "left")
        .withColumns(output_columns)
        .drop(key_col, line_numbers_col, n_chars_col)
    )


def normalise_line(line: Column) -> Column:
    """Lowercase a line, keep only its letters, marks and numbers, and replace each run of digits with 0."""
    return lower(
        regexp_replace(regexp_replace(line, r"[^\p{L}\p{M}\p{N}]+", ""), "[0-9]+", "0")
    )


def _explode_and_hash_lines(
    documents_df: DataFrame, key: Column, host: Column
) -> DataFrame:
    """Return one row per line with alphanumeric content. ``length`` includes the preceding newline."""
    text = text_or_empty()
    document_columns = {
        "document": key,
        "host_hash": xxhash64(host),
        "n_chars": length(text),
    }
    keyed_df = with_columns_evaluated_once(
        documents_df.select("doc_id", "text", host), **document_columns
    )
    lines_df = keyed_df.select(
        *document_columns, posexplode(split(text, "\n")).alias("line_no", "line")
    )
    return (
        with_columns_evaluated_once(lines_df, form=normalise_line(col("line")))
        .filter(col("form") != "")
        .select(
            "document",
            "n_chars",
            "line_no",
            (length("line") + (col("line_no") > 0).cast("int")).alias("length"),
            struct("host_hash", xxhash64("form").alias("hash")).alias("line"),
        )
    )


def _find_frequent_lines(
    lines_df: DataFrame, max_documents: int, max_share: float, threshold_cap: int
) -> DataFrame:
    """Return lines whose document frequency exceeds their host's ``limit``, with their total occurrence ``count``."""
    candidates_df = stage_as_parquet(
        lines_df.groupBy("line", "document.content")
        .count()
        .groupBy("line")
        .agg(count("*").alias("n_documents"), F.sum("count").alias("count"))
        .filter(col("n_documents") > max_documents)
        .withColumn("host_hash", col("line.host_hash")),
        "common-lines",
    )
    host_counts_df = lines_df.groupBy("line.host_hash").agg(
        count_distinct("document.content").alias("host_documents")
    )
    threshold = greatest(
        lit(max_documents), least(max_share * col("host_documents"), lit(threshold_cap))
    )
    with_threshold_df = lookup(
        candidates_df, host_counts_df, "host_hash", "inner"
    ).withColumn("limit", threshold)
    return with_threshold_df.filter(col("n_documents") > col("limit")).select(
        "line", "limit", "count"
    )


def _group_near_duplicates(texts_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Assign each document in ``matches_df`` a per-host ``group``, flagging the canonical text with ``is_first``."""
    # Hash the row key into a surrogate id, since the original id may be null or shared by different texts.
    doc_id = xxhash64("document").alias("doc_id")
    matched_docs_df = stage_as_parquet(
        matches_df.select("document", "line.host_hash").distinct(), "line-holders"
    ).select("*", doc_id)
    duplicates_df = near_duplicates(
        texts_df.select(doc_id, "text"), among=matched_docs_df
    )
    components_df = duplicates_df.select("doc_id", "component_id").distinct()
    group = struct("host_hash", "component_id").alias("group")
    members_df = stage_as_parquet(
        matched_docs_df.join(components_df, "doc_id").select("document", group),
        "members",
    )
    canonical_content = min_by(
        "document.content",
        nulls_last_sort_key(col("document.doc_id"), col("document.content")),
    )
    with_canonical_df = lookup(
        members_df,
        members_df.groupBy("group").agg(canonical_content.alias("first")),
        "group",
        "inner",
    )
    return with_canonical_df.select(
        "document", "group", (col("document.content") == col("first")).alias("is_first")
    )


def _find_lines_to_remove(
    matches_df: DataFrame, hot_lines_df: DataFrame, min_remaining: float
) -> DataFrame:
    """Return ``(document, numbers, characters)`` for the lines to remove, given frequent lines and document groups."""

    def aggregate_removals(condition: Column) -> Column:
        line_numbers = collect_list(when(condition, col("line_no")))
        n_chars = F.sum(when(condition, col("length")))
        return struct(line_numbers.alias("numbers"), n_chars.alias("characters"))

    group_counts_df = matches_df.groupBy("line").agg(
        count_distinct("group").alias("n_groups")
    )
    removals_df = (
        lookup(matches_df, group_counts_df, "line", "inner", hot_lines_df)
        .groupBy("document", "n_chars", "is_first")
        .agg(
            aggregate_removals(lit(True)).alias("frequent"),
            aggregate_removals(col("n_groups") > col("limit")).alias("boilerplate"),
        )
    )
    below_min_remaining = col("n_chars") - col(
        "frequent.characters"
    ) < min_remaining * col("n_chars")
    to_remove = when(below_min_remaining & ~col("is_first"), col("frequent")).otherwise(
        col("boilerplate")
    )
    return (
        removals_df.withColumn("lost", to_remove)
        .select("document", "lost.*")
        .filter(size("numbers") > 0)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(
            transform(remaining, lambda line_no: get(lines, line_no)), "\n"
        )

    return bind(split(text, "\n"), join_remaining_lines)
