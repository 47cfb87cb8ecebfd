"""Queries that run the corpus operators with production settings on a data directory's ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from riskframe.llm import byte_bpe
from riskframe.llm.documents import text_or_empty
from riskframe.llm.length_buckets import pack_batches
from riskframe.llm.line_frequency import evaluate_quality
from riskframe.llm.minhash import MinHash
from riskframe.llm.near_duplicates import near_duplicates
from riskframe.llm.secret_ledger import scan_secrets
from riskframe.llm.secret_rules import BASE_RULES, REPORT_RULES
from riskframe.llm.surrogates import replace_personal_data
from riskframe.llm.text_statistics import STATISTICS
from riskframe.llm.token_counts import count_tokens
from riskframe.llm.token_files import read_token_files, write_token_files
from riskframe.llm.toxicity import ToxicityModel, train_toxicity_model
from riskframe.llm.vocabulary import get_vocabulary_path
from riskframe.sources.tables import repartition_if_small, read_table
from riskframe.workspace import new_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 512
EOS_TOKEN_ID = 0
TOXICITY_THRESHOLD = 0.7
SURROGATE_KEY_SETTING = "spark.riskframe.surrogates.secret"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences and assign each sequence a training batch and slot."""
    return pack_batches(
        count_tokens(
            read_documents(spark, data_dir), get_vocabulary_path(TOKENIZER_FILE)
        )
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate removal results and quality filter outcome."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_lines_removed",
        "n_chars_removed",
        "depleted",
        "text",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    vocabulary = byte_bpe.BpeVocabulary.read(get_vocabulary_path(RANKS_FILE))
    return byte_bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(byte_bpe.pack_as_uint32("ids", vocabulary), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using word bigram shingles and flag the one to keep in each group."""
    return near_duplicates(read_documents(spark, data_dir), MinHash(shingle_words=2))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    return count_tokens(
        read_documents(spark, data_dir), get_vocabulary_path(TOKENIZER_FILE)
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def held_out() -> Column:
    """Return whether a document is in the holdout set, the third of the corpus excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets ``TOXICITY_THRESHOLD``."""
    scored = build_toxicity_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document's text with surrogates.

    The secret key is read from ``SURROGATE_KEY_SETTING`` in the session config. It defaults to a hash of all texts,
    which is deterministic across runs and can only be derived with access to the corpus.
    """
    documents = read_documents(spark, data_dir)
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        hash_sums = (
            F.sum(xxhash64(lit(seed), "text").cast("decimal(38, 0)"))
            for seed in range(4)
        )
        key = "/".join(map(str, documents.agg(*hash_sums).first()))
    pseudonymised = replace_personal_data(documents, key)
    return pseudonymised.select(
        "doc_id",
        "text",
        size("surrogates").cast("bigint").alias("n_replaced"),
        "surrogates",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and token ID checksum."""
    path = new_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        get_vocabulary_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets with a new ledger, returning counts and a digest of the base kinds, plus all spans.

    Spans for base kinds cover the full match, so an assignment's span starts at its keyword.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    documents = read_table(spark, data_dir, "documents")
    return scan_secrets(
        documents, new_folder(spark, "ledger"), rules=REPORT_RULES
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )
