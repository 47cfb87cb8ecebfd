"""Pipeline that turns raw documents into a training batch plan.

Each stage consumes the previous stage's output, which is materialized as Parquet in the shared folder before the
next stage starts. Every stage except the last returns the documents table schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from riskframe.llm.length_buckets import pack_batches
from riskframe.llm.line_frequency import evaluate_quality
from riskframe.llm.near_duplicates import drop_near_duplicates
from riskframe.llm.queries import (
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    read_documents,
    build_toxicity_model,
)
from riskframe.llm.secret_ledger import redact_secrets
from riskframe.llm.token_counts import count_tokens
from riskframe.llm.vocabulary import get_vocabulary_path
from riskframe.workspace import new_folder, stage_as_parquet

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines, then drop documents that lost too much content or are too short or repetitive.

    Null and empty texts count as too short. Nulls in other columns and duplicate rows pass through. As in every
    stage, long texts are not truncated, extra columns are ignored, and empty input produces empty output.
    """
    return _recompute_char_counts(
        evaluate_quality(docs.select(DOCUMENT_COLUMNS)).filter("kept")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string. Nulls in other columns and duplicate rows pass through.
    """
    scored_df = build_toxicity_model(spark, sf_dir).score(docs.select(DOCUMENT_COLUMNS))
    return scored_df.filter(col("score") < TOXICITY_THRESHOLD).select(DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster linked by 80% similarity on five-word shingles.

    Duplicate rows collapse to one. Documents with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text. All rows are kept, including duplicates and rows with nulls."""
    return _recompute_char_counts(
        redact_secrets(docs.select(DOCUMENT_COLUMNS), new_folder(spark, "ledger"))
    )


def plan_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into sequences and assign them to batches. Null or empty text yields one zero-token sequence."""
    return pack_batches(count_tokens(docs, get_vocabulary_path(TOKENIZER_FILE)))


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", plan_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``PIPELINE_STAGES`` on the documents table in ``sf_dir`` and return the batch plan."""
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )
