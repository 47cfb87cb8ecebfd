"""Incremental secret scanning over every version of every file.

Each version's text is a blob, content-addressed by its SHA-256. The ledger is a Parquet table that records which rule
versions each blob has been scanned with and their findings, as offsets only. A run scans only the (blob, rule version)
pairs missing from the ledger, then joins the findings back to every path that references the blob. New history
therefore only requires scanning new content, and a new or edited rule requires one pass with that rule alone.

The ledger is append-only and its rows are immutable. Failed, repeated or concurrent runs can at worst write duplicate
records, which are deduplicated on read.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    flatten,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskframe.functions.columns import create_literal_df
from riskframe.llm.documents import text_or_empty, temp_column_name
from riskframe.llm.ragged import RaggedArray, to_python_list
from riskframe.llm.secret_rules import DEFAULT_RULES, Rule
from riskframe.operators.joins import find_hot_keys, lookup
from riskframe.sources.paths import find_paths
from riskframe.workspace import stage_as_parquet

_FINDINGS_TYPE = "array<struct<rule_version: string, start: bigint, end: bigint>>"
LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, found {_FINDINGS_TYPE}"


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger and return the ``keys``, ``blob`` and ``findings`` for each row of ``versions``.

    ``versions`` has a ``text`` column and the ``keys`` that identify it, such as path and commit. ``findings`` lists
    ``(kind, start, end)`` with end-exclusive code point offsets, sorted by start and then by position in ``rules``.

    Null text is treated as the empty blob and has no findings. Keys may be null or duplicated; each input row produces
    one output row, so empty input gives empty output. Long texts are scanned in full. Other columns are ignored, and
    no key may be named ``blob`` or ``findings``. To avoid skew from duplicate blobs, only one representative path per
    blob is scanned, and the join back to the paths is salted.
    """
    spark = versions.sparkSession
    rule_versions = lit([rule.version for rule in rules])
    texts = versions.select(
        struct(*keys).alias("path"),
        content_hash().alias("blob"),
        text_or_empty().alias("text"),
    )
    paths = stage_as_parquet(texts.drop("text"), "blob-paths")
    path_hash = xxhash64("path")
    blobs = stage_as_parquet(
        paths.groupBy("blob").agg(
            F.min(path_hash).alias("path_hash"), count("*").alias("count")
        ),
        "blobs",
    )

    def needs_scan(rule_index: Column) -> Column:
        return ~coalesce(
            array_contains("scanned", get(rule_versions, rule_index)), lit(False)
        )

    scanned_blobs = (
        read_ledger(spark, ledger_path)
        .groupBy("blob")
        .agg(_collect_array_union("rule_versions").alias("scanned"))
    )
    pending_blobs = stage_as_parquet(
        blobs.join(scanned_blobs, "blob", "left")
        .select(
            "blob",
            "path_hash",
            F.filter(lit(list(range(len(rules)))), needs_scan).alias("rule_nos"),
        )
        .where(size("rule_nos") > 0),
        "unseen-blobs",
    )
    if not pending_blobs.isEmpty():
        pending_texts = texts.withColumn("path_hash", path_hash).join(
            pending_blobs, ["blob", "path_hash"]
        )
        scan_results = pending_texts.select("blob", "rule_nos", "text").mapInArrow(
            partial(
                _scan_batches, rules, to_arrow_type(DataType.fromDDL(_FINDINGS_TYPE))
            ),
            f"blob binary, rule_nos array<int>, found {_FINDINGS_TYPE}",
        )
        applied_versions = transform(
            "rule_nos", lambda rule_index: get(rule_versions, rule_index)
        ).alias("rule_versions")
        scan_results.distinct().select("blob", applied_versions, "found").write.mode(
            "append"
        ).parquet(ledger_path)

    ledger_findings = read_ledger(spark, ledger_path).where(size("found") > 0)
    findings_by_blob = ledger_findings.groupBy("blob").agg(
        _collect_array_union("found").alias("found")
    )
    return lookup(
        paths, findings_by_blob, "blob", hot=find_hot_keys(blobs, "blob")
    ).select(
        "path.*",
        "blob",
        _filter_current_findings(
            coalesce("found", array().cast(_FINDINGS_TYPE)), rules
        ).alias("findings"),
    )


def redact_secrets(
    documents: DataFrame, ledger_path: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Replace each secret in ``text`` with ``[REDACTED]``, merging overlapping spans, and add ``n_secrets``.

    All rows are returned. Texts without findings, including null and empty texts, are unchanged. Otherwise
    this behaves like ``scan_secrets``.
    """
    join_key_col = temp_column_name()
    findings_col = temp_column_name()
    document_findings = (
        scan_secrets(documents, ledger_path, rules=rules)
        .where(size("findings") > 0)
        .select(
            struct("doc_id", "blob").alias(join_key_col),
            col("findings").alias(findings_col),
        )
        .distinct()
    )
    joined = documents.join(
        document_findings,
        struct("doc_id", content_hash().alias("blob")) == col(join_key_col),
        "left",
    )
    # Only send texts that need redaction to the Python workers.
    redacted = arrow_udf(_redact, "string")(
        when(col(findings_col).isNotNull(), text_or_empty()), findings_col
    )
    column_updates = {
        "text": coalesce(redacted, "text"),
        "n_secrets": coalesce(array_size(findings_col), lit(0)),
    }
    return joined.withColumns(column_updates).drop(join_key_col, findings_col)


def content_hash() -> Column:
    """Return the SHA-256 digest of ``text`` as bytes."""
    return unhex(sha2(text_or_empty(), 256))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger, which has one row per blob scan. Return an empty DataFrame if it does not exist yet."""
    if not find_paths(spark, ledger_path):
        return create_literal_df(spark, [], LEDGER_SCHEMA).limit(0)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def _collect_array_union(array_col: str) -> Column:
    return array_distinct(flatten(collect_set(array_col)))


def _filter_current_findings(findings: Column, rules: Sequence[Rule]) -> Column:
    """Return the sorted findings of the current rule versions. Findings of earlier versions remain in the ledger."""
    versions = lit([rule.version for rule in rules])
    kinds = lit([rule.kind for rule in rules])

    def to_sort_key(span: Column) -> Column:
        rule_position = array_position(versions, span["rule_version"]).cast("int")
        return struct(
            span["start"].alias("start"),
            rule_position.alias("place"),
            span["end"].alias("end"),
        )

    def to_finding(span: Column) -> Column:
        kind = element_at(kinds, span["place"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(
        sort_array(
            F.filter(transform(findings, to_sort_key), lambda span: span["place"] > 0)
        ),
        to_finding,
    )


def _scan_batches(
    rules: Sequence[Rule], found_type: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pending_rules = RaggedArray.from_lists(batch["rule_nos"])
        row_indexes = pending_rules.owners()
        findings_by_row = [[] for _ in range(len(batch))]
        for rule_index, rule in enumerate(rules):
            rows_to_scan = row_indexes[pending_rules.values == rule_index]
            version = rule.version
            texts = (
                batch["text"]
                if len(rows_to_scan) == len(batch)
                else batch["text"].take(rows_to_scan)
            )
            for row, start, end in rule.search(texts):
                findings_by_row[rows_to_scan[row]].append((version, start, end))
        yield batch.drop_columns("text").append_column(
            "found", pa.array(findings_by_row, found_type)
        )


def _redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
    def redact_spans(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], "[REDACTED]"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    rows = zip(to_python_list(texts), findings.to_pylist(), strict=True)
    return pa.array(
        [redact_spans(text, spans) if spans else None for text, spans in rows],
        pa.string(),
    )
