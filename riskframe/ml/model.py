"""Train, save and apply the default prediction model: fitted preprocessing followed by gradient-boosted trees."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from riskframe.ml.encoder import FEATURE_VECTOR_COLUMN, TreeEncoder
from riskframe.ml.leaves import default_probability
from riskframe.ml.stages import DerivedFeatures, Interactions, SmartImputer
from riskframe.operators.labels import filter_labelled
from riskframe.schemas import LABEL, LOAN_FEATURES
from riskframe.sources.paths import check_safe_to_overwrite
from riskframe.workspace import cached, checkpoint_df

PREDICTION_COLUMN = "Prediction"
PROBABILITY_COLUMN = "Probability_Default"
DECISION_THRESHOLD = 0.5

# Number of quantile bins used to find candidate splits for numeric features.
N_NUMERIC_BINS = 32
# Each level of each tree runs as a Spark job, so tasks need enough rows to amortise their launch overhead.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 2_000_000

_WEIGHT_COLUMN = "_weight"
_CLASS_PROBABILITIES_COLUMN = "_class_probabilities"


@dataclass(frozen=True)
class Boosting:
    """Classifier hyperparameters. The defaults match the production model."""

    trees: int = 100
    max_depth: int = 9
    learning_rate: float = 0.16455239155781587
    row_sample: float = 1.0
    column_sample: float = 1.0
    seed: int = 42
    # Minimum fraction of a tree's rows per leaf; 0 disables the limit. MLlib does not regularise the values of
    # small leaves, so deep trees overfit without it.
    min_leaf_share: float = 0.03


def build_preprocessing_pipeline(
    fill: bool = True,
    interactions: bool = False,
    features: Sequence[str] = LOAN_FEATURES,
) -> Pipeline:
    """Build the preprocessing pipeline for raw applications. ``fill=False`` only flags missing values in ``features``."""
    stages = [SmartImputer(fill=fill, inputCols=list(features)), DerivedFeatures()]
    return Pipeline(stages=[*stages, Interactions()] if interactions else stages)


def select_training_rows(
    df: DataFrame, features: Sequence[str] = LOAN_FEATURES
) -> DataFrame:
    """Return the labelled rows with only ``features`` and the label, to prevent leakage from IDs or timestamps."""
    if LABEL not in df.columns:
        raise ValueError(f"The label column '{LABEL}' is absent.")
    return filter_labelled(df).select(
        *(name for name in features if name in df.columns), LABEL
    )


def fit_encoding(
    train_df: DataFrame, fill: bool = True, interactions: bool = False
) -> PipelineModel:
    """Fit the preprocessing stages on the output of ``select_training_rows``. The last stage is the encoder."""
    stages = build_preprocessing_pipeline(
        fill, interactions, train_df.drop(LABEL).columns
    ).getStages()
    return Pipeline(stages=[*stages, TreeEncoder()]).fit(train_df)


def build_weighted_examples(encoded_df: DataFrame) -> DataFrame:
    """Deduplicate encoded rows into count-weighted examples and checkpoint them for training.

    Deduplication removes the skew caused by heavily repeated rows. Partitioning and sorting by content hash
    makes the model independent of input row order and file layout.
    """
    row_count = encoded_df.count()
    if row_count == 0:
        raise ValueError("There is no labelled record to train on.")
    parallelism = encoded_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(row_count // MIN_ROWS_PER_TASK, parallelism),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )
    row_hash = xxhash64(FEATURE_VECTOR_COLUMN, LABEL)
    weighted_df = encoded_df.groupBy(FEATURE_VECTOR_COLUMN, LABEL).agg(
        count("*").alias(_WEIGHT_COLUMN)
    )
    return checkpoint_df(
        weighted_df.repartition(n_partitions, row_hash).sortWithinPartitions(row_hash)
    )


def fit_trees(examples_df: DataFrame, boosting: Boosting) -> GBTClassificationModel:
    """Fit gradient-boosted trees with log loss on the output of ``build_weighted_examples``."""
    nominal_attrs = (
        examples_df.schema[FEATURE_VECTOR_COLUMN]
        .metadata["ml_attr"]["attrs"]
        .get("nominal", ())
    )
    max_cardinality = max((attr["num_vals"] for attr in nominal_attrs), default=0)
    classifier = GBTClassifier(
        featuresCol=FEATURE_VECTOR_COLUMN,
        labelCol=LABEL,
        weightCol=_WEIGHT_COLUMN,
        predictionCol="_prediction",
        maxIter=boosting.trees,
        maxDepth=boosting.max_depth,
        stepSize=boosting.learning_rate,
        subsamplingRate=boosting.row_sample,
        featureSubsetStrategy=(
            "all" if boosting.column_sample == 1 else str(boosting.column_sample)
        ),
        minWeightFractionPerNode=boosting.min_leaf_share * boosting.row_sample,
        maxBins=max(N_NUMERIC_BINS, max_cardinality),
        checkpointInterval=5,
        seed=boosting.seed,
    )
    return (
        classifier.setRawPredictionCol("_margins")
        .setProbabilityCol(_CLASS_PROBABILITIES_COLUMN)
        .fit(examples_df)
    )


def train_model(
    df: DataFrame,
    features: Sequence[str] = LOAN_FEATURES,
    boosting: Boosting = Boosting(),
    fill: bool = True,
    interactions: bool = False,
) -> PipelineModel:
    """Fit the imputer, encoder and classifier on the rows labelled 0 or 1. Raises if there are none."""
    with cached(select_training_rows(df, features)) as train_df:
        encoding_model = fit_encoding(train_df, fill, interactions)
        examples_df = build_weighted_examples(encoding_model.transform(train_df))
    return PipelineModel([*encoding_model.stages, fit_trees(examples_df, boosting)])


def check_model_path(path: str) -> None:
    """Raise if ``path`` contains anything other than a model. Jobs call this before training to fail fast."""
    check_safe_to_overwrite(
        SparkSession.active(), path, own_prefixes=("metadata", "stages")
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save all stages to one directory, overwriting any existing model."""
    check_model_path(path)
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved model or preprocessing pipeline from its self-contained directory."""
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return the input rows with ``PREDICTION_COLUMN`` and ``PROBABILITY_COLUMN`` appended.

    This is a projection, unless a high-cardinality categorical feature has to be encoded with a join.
    """
    *stages, encoder, gbt_model = model.stages
    encoded_df = encoder.with_slots(
        PipelineModel(stages).transform(df.withColumn("_raw", struct("*")))
    )
    probability = col(PROBABILITY_COLUMN)
    return encoded_df.withColumn(
        PROBABILITY_COLUMN, default_probability(gbt_model, encoder.feature_values())
    ).select(
        "_raw.*",
        (probability > DECISION_THRESHOLD).cast("int").alias(PREDICTION_COLUMN),
        probability,
    )


def get_category_codes(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return the model's code and the row count for each level of each categorical feature in ``df``."""
    *stages, encoder, _ = model.stages
    return encoder.level_counts(PipelineModel(stages).transform(df))


def compute_loss_per_tree(
    gbt_model: GBTClassificationModel, encoded_df: DataFrame
) -> list[float | None]:
    """Compute mean log loss on encoded, labelled rows after each tree, in one pass. Values are None for empty input."""
    if encoded_df.isEmpty():
        return [None] * gbt_model.getNumTrees
    # MLlib's log loss is twice the standard (natural log) value. No clipping is needed: gradient steps shrink as the
    # model gains confidence, so probabilities stay much further from 0 and 1 than the other metrics' clipping bounds.
    return [
        loss / 2
        for loss in gbt_model.evaluateEachIteration(
            encoded_df.withColumn(_WEIGHT_COLUMN, lit(1.0))
        )
    ]
