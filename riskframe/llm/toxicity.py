"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

Examples are assigned to folds by a hash of their text. Each example's features use an out-of-fold lexicon, so the
trees rely on learned terms only to the extent that they generalize to unseen text. One fold is held out from tree
training and used to calibrate the margins into probabilities.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from riskframe.llm.documents import make_text_udf, text_or_empty, temp_column_name
from riskframe.llm.toxicity_features import extract_dense_features
from riskframe.llm.toxicity_lexicon import TermEvidence
from riskframe.sources.paths import read_text, write_text_atomic
from riskframe.workspace import stage_as_parquet

MAX_EXAMPLES = 20_000
N_FOLDS = 4
CALIBRATION_FOLD = 0
GBT_PARAMS = {
    "maxIter": 25,
    "maxDepth": 3,
    "stepSize": 0.2,
    "minInstancesPerNode": 3,
    "seed": 1,
}
# Use few tasks: each level of each tree runs a Spark job, and the features total only a few megabytes.
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier. If trained without both classes, it has no trees and predicts ``base_rate``."""

    base_rate: float
    lexicon: tuple[str, ...] = ()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text is toxic. Only the ``text`` column is read.

        Null texts are treated as empty. Rows are scored independently, without a shuffle: null ids and duplicate
        rows are preserved, empty input gives empty output, and time and memory are linear in text length.
        """
        if self.trees is None:
            return documents.withColumn("score", lit(self.base_rate))
        features_col = temp_column_name()
        margins_col = temp_column_name()
        score_col = temp_column_name()
        predictions = _with_margins(
            documents.withColumn(features_col, _features(self.lexicon)),
            self.trees,
            features_col,
            margins_col,
        )
        calibration = (
            self.calibration.copy()
            .setFeaturesCol(margins_col)
            .setPredictionCol(score_col)
        )
        return (
            calibration.transform(predictions)
            .withColumn("score", col(score_col))
            .drop(features_col, margins_col, score_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        metadata = {
            "base_rate": self.base_rate,
            "lexicon": self.lexicon,
            "has_trees": self.trees is not None,
        }
        write_text_atomic(spark, f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        metadata = json.loads(read_text(spark, f"{path}/model.json"))
        if not metadata["has_trees"]:
            return cls(metadata["base_rate"])
        trees = GBTClassificationModel.load(f"{path}/trees")
        calibration = IsotonicRegressionModel.load(f"{path}/calibration")
        return cls(
            metadata["base_rate"], tuple(metadata["lexicon"]), trees, calibration
        )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on the ``documents`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` documents are used, sampled by a hash of the id. Null ids and null labels are ignored.
    Examples are deduplicated by text and treated as toxic if any duplicate is labelled toxic.
    """
    examples = stage_as_parquet(
        _sample_training_examples(documents, labels, max_examples), "toxicity-examples"
    )
    counts = {
        (label, fold): count
        for label, fold, count in examples.groupBy("label", "fold").count().collect()
    }
    n_examples = sum(counts.values())
    base_rate = (sum(count for (label, _), count in counts.items() if label) + 0.5) / (
        n_examples + 1
    )
    if len({label for label, _ in counts}) < 2:
        return ToxicityModel(base_rate)

    evidence = TermEvidence(examples, N_FOLDS)
    folds = (
        examples.filter(col("fold") == fold).withColumn(
            "features", _features(evidence.lexicon(without_fold=fold))
        )
        for fold in range(N_FOLDS)
    )
    dataset = stage_as_parquet(
        reduce(DataFrame.union, folds).drop("text"), "toxicity-features"
    )
    # Repartition and sort so that training is deterministic regardless of the input partitioning.
    n_partitions = n_examples // _EXAMPLES_PER_TASK + 1
    dataset = dataset.repartition(n_partitions, "example").sortWithinPartitions(
        "example"
    )

    training_set, calibration_set = dataset, dataset
    if len({(label, fold == CALIBRATION_FOLD) for label, fold in counts}) == 4:
        training_set = dataset.filter(col("fold") != CALIBRATION_FOLD)
        calibration_set = dataset.filter(col("fold") == CALIBRATION_FOLD)
    trees = GBTClassifier(**GBT_PARAMS).fit(training_set.coalesce(n_partitions))
    predictions = _with_margins(calibration_set, trees, "features", "margins")
    calibration = IsotonicRegression(featuresCol="margins", featureIndex=1).fit(
        predictions
    )
    return ToxicityModel(base_rate, evidence.lexicon(), trees, calibration)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return (
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("example", xxhash64("text"))
        .withColumn("fold", pmod("example", lit(N_FOLDS)))
    )


def _features(lexicon: Sequence[str]) -> Column:
    features_udf = make_text_udf(
        lambda batches: (extract_dense_features(texts, lexicon) for texts in batches),
        "array<double>",
    )
    return array_to_vector(features_udf(text_or_empty()))


def _with_margins(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, margins_col: str
) -> DataFrame:
    margin_model = (
        trees.copy().setFeaturesCol(features_col).setRawPredictionCol(margins_col)
    )
    return margin_model.setProbabilityCol("").setPredictionCol("").transform(df)
