"""Test the pipeline on a corpus with a targeted case for each stage. The toxic text and credentials are synthetic."""

import pytest

import corpus_pipeline
from riskframe.workspace import stage_as_parquet
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import create_df, records

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = generate_text(999, 60, words_per_line=60)
CLEAN, TOXIC = range(100, 220), range(300, 340)


def write_tables(spark, output_dir, texts, labels):
    rows = [(doc_id, text, None, "host", None) for doc_id, text in texts]
    create_df(spark, rows, SCHEMA).write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [
        *(
            (doc_id, generate_text(doc_id, 200) + f"\n{FOOTER}" * (doc_id % 2))
            for doc_id in CLEAN
        ),
        *(
            (doc_id, generate_text(doc_id, 197) + " you stupid idiot")
            for doc_id in TOXIC
        ),
        (1, None),
        (2, ""),
        (3, FOOTER + "\nlittle else"),
        (4, generate_text(4, 200) + " token=made-up-value"),
        (5, generate_text(5, 20_000)),
        (6, generate_text(6, 200)),
        (6, generate_text(6, 200)),
        (7, generate_text(6, 200) + " appended"),
        (None, generate_text(8, 200)),
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in (*CLEAN, *TOXIC)]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), texts, labels)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    results, dropped_ids = {}, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        input_ids = {row["doc_id"] for row in records(docs_df)}
        docs_df = stage_as_parquet(
            stage(
                spark,
                add_conflicting_columns(docs_df, "kept", "score", "n_tokens"),
                folder,
            ),
            name,
        )
        results[name] = records(docs_df)
        dropped_ids[name] = input_ids - {row["doc_id"] for row in results[name]}
        assert (
            name == "packing" or docs_df.dtypes == create_df(spark, [], SCHEMA).dtypes
        )

    assert list(dropped_ids.values()) == [{1, 2, 3}, set(TOXIC), {7}, set(), set()]
    texts = {row["doc_id"]: row["text"] for row in results["secret_scan"]}
    assert len(texts) == len(results["secret_scan"])
    assert all(texts[doc_id] == generate_text(doc_id, 200) for doc_id in CLEAN)
    assert texts[4].endswith(" token=[REDACTED]")
    assert all(row["n_chars"] == len(row["text"]) for row in results["secret_scan"])
    assert sum(row["doc_id"] == 5 for row in results["packing"]) > 1


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    assert (
        records(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))) == []
    )
