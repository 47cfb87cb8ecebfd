"""Test toxicity features on worked examples and model accuracy on holdout data. The abusive text is synthetic."""

import random

import pyarrow as pa
import pytest

from riskframe.llm.toxicity import ToxicityModel, train_toxicity_model
from riskframe.llm.toxicity_features import FEATURES, extract_dense_features
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, records, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def example(doc_id):
    """Generate a document row. Every fifth has toxic words with a made-up stem absent from the seed lexicons."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 80).split()
    if doc_id % 5 == 0:
        for index in rng.sample(range(len(words)), 3):
            words[index] = "zorg" + "".join(rng.choices(SYLLABLES, k=2))
    return doc_id, " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1000, 1300)]
    edge_case_labels = [
        (None, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (100, 0),
        (100, 0),
        (99_999, 1),
    ]
    rows = [*map(example, range(1000, 1300)), *make_edge_case_rows()]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "label", "fold", "features", "toxic"
    )
    return train_toxicity_model(
        docs_df, create_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_dense_features_match_worked_example():
    texts = [
        "",
        "YOU are such an 1d10t, and stuuupid! a b c d e zorgba zorg zorgba crap",
        "you",
    ]
    empty, abusive, harmless = extract_dense_features(
        pa.array(texts), ["zorg*"]
    ).to_pylist()
    assert set(empty) == {0}
    assert dict(zip(FEATURES, abusive)) == {
        "insult_density": 2 / 16,
        "profanity_density": 1 / 16,
        "threat_density": 0,
        "learned_density": 2 / 16,
        "abuse_density": 5 / 16,
        "abuse_words": 5,
        "distinct_abuse_words": 4,
        "most_abuse_in_a_passage": 5,
        "second_person_density": 1 / 16,
        "abuse_near_second_person": 1,
        "capitals_rate": 1 / 16,
        "punctuation_rate": 1 / 16,
        "obfuscation_rate": 2 / 16,
        "obfuscated_abuse_words": 2,
        "words": 16,
    }
    assert (
        harmless
        == extract_dense_features(pa.array(texts[2:]), ["zorg*"]).to_pylist()[0]
    )


def test_model_learns_stem_and_classifies_unseen_texts(spark, model):
    assert model.lexicon[0] in ("zor*", "zorg*")
    scored_rows = records(
        model.score(create_documents_df(spark, map(example, range(2000, 2200))))
    )
    assert all((row["score"] >= 0.7) == (row["doc_id"] % 5 == 0) for row in scored_rows)
    assert list(model.calibration.predictions) == sorted(model.calibration.predictions)


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    docs_df = create_documents_df(spark, map(example, range(2000, 2010)))
    for name, original_model in (("trained", model), ("constant", ToxicityModel(0.25))):
        original_model.save(spark, str(tmp_path / name))
        assert_rows_equal(
            ToxicityModel.load(spark, str(tmp_path / name)).score(docs_df),
            collect_tuples(original_model.score(docs_df)),
        )


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored_df = model.score(
        add_conflicting_columns(
            create_documents_df(spark, make_edge_case_rows()),
            "score",
            "features",
            "prediction",
        )
    )
    assert_rows_equal(
        scored_df.drop("score"),
        [(*row, "mine", "mine", "mine") for row in make_edge_case_rows()],
    )
    scores = {(row["text"] or "", row["score"]) for row in records(scored_df)}
    assert len(scores) == len({text or "" for _, text in make_edge_case_rows()})
    assert all(0 <= score < 0.7 for _, score in scores)
    assert collect_tuples(model.score(create_documents_df(spark, []))) == []


@pytest.mark.parametrize(
    ("labels", "base_rate"), [([], 0.5), ([(n, 0) for n in range(1, 10)], 0.5 / 5)]
)
def test_falls_back_to_sample_base_rate_when_a_class_is_missing(
    spark, labels, base_rate
):
    docs_df = create_documents_df(spark, map(example, range(1, 10)))
    model = train_toxicity_model(
        docs_df, create_df(spark, labels, LABELS_SCHEMA), max_examples=4
    )
    assert set(collect_tuples(model.score(docs_df).select("score"))) == {(base_rate,)}


def test_trains_on_only_two_examples(spark):
    docs_df = create_documents_df(spark, [(1, None), (2, "you idiot")])
    scored_df = train_toxicity_model(
        docs_df, create_df(spark, [(1, 0), (2, 1)], LABELS_SCHEMA)
    ).score(docs_df)
    assert all(0 <= row["score"] <= 1 for row in records(scored_df))
