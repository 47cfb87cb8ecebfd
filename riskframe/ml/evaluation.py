"""Evaluate a trained model on labelled holdout data."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_min,
    array_position,
    array_prepend,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    element_at,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskframe.functions.columns import typed_literal, create_literal_df
from riskframe.functions.numbers import nan_to_null
from riskframe.functions.statistics import total_log_loss
from riskframe.ml.model import (
    DECISION_THRESHOLD,
    PREDICTION_COLUMN,
    PROBABILITY_COLUMN,
    compute_loss_per_tree,
    score,
)
from riskframe.operators.labels import class_counts, filter_labelled
from riskframe.operators.ordering import PARTITION_ID_COLUMN, add_row_numbers
from riskframe.operators.profiling import (
    reindex_by_column_name,
    medians,
    modes,
    unpivot_columns,
)
from riskframe.operators.screening import auc, add_cumulative_class_counts
from riskframe.schemas import LABEL, LOAN_FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from riskframe.workspace import cached, checkpoint_df, stage_as_parquet

N_RISK_BANDS = 10
# Application attributes that define the groups compared in fairness checks.
FAIRNESS_ATTRIBUTES = ("gender", "foreign_worker")

_BASELINE_VARIANT = ""


def _total(count: Column | str) -> Column:
    return coalesce(F.sum(count), lit(0))


def _mean_log_loss(repaid: Column, defaulted: Column, probability: Column) -> Column:
    return try_divide(
        F.sum(total_log_loss(repaid, defaulted, probability)), F.sum(repaid + defaulted)
    )


def compute_metrics(
    scored_df: DataFrame, by: str | None = None, base_rate: float | None = None
) -> DataFrame:
    """Compute counts, log loss, ROC AUC and true and false positives, overall or for each value of ``by``.

    If ``base_rate`` is given, ``base_logloss`` is the loss from predicting that rate for every row.
    """
    group_key = lit("all") if by is None else col(by)
    counts_df = (
        filter_labelled(scored_df)
        .groupBy(group_key.alias("series"), col(PROBABILITY_COLUMN).alias("value"))
        .agg(*class_counts())
    )
    repaid = col("class_0")
    defaulted = col("class_1")
    is_flagged = col("value") > DECISION_THRESHOLD
    baseline_metrics = (
        []
        if base_rate is None
        else [_mean_log_loss(repaid, defaulted, lit(base_rate)).alias("base_logloss")]
    )
    return (
        add_cumulative_class_counts(counts_df, "series")
        .groupBy([] if by is None else [col("series").alias(by)])
        .agg(
            _total(repaid + defaulted).alias("application_count"),
            _total(defaulted).alias("default_count"),
            *baseline_metrics,
            _mean_log_loss(repaid, defaulted, col("value")).alias("logloss"),
            auc().alias("auc"),
            _total(when(is_flagged, defaulted)).alias("true_positives"),
            _total(when(is_flagged, repaid)).alias("false_positives"),
        )
    )


def default_rate(df: DataFrame) -> float | None:
    """Return the fraction of labelled rows that defaulted."""
    return filter_labelled(df).agg(avg(LABEL)).first()[0]


def compute_loss_curve(
    model: PipelineModel, training_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Compute training and holdout log loss after each tree, and flag the tree count with the lowest holdout loss."""
    *feature_stages, gbt_model = model.stages
    row_counts, losses = {}, {}
    for name, df in (("training", training_df), ("holdout", holdout_df)):
        with cached(filter_labelled(df)) as labelled_df:
            row_counts[name] = labelled_df.count()
            losses[name] = compute_loss_per_tree(
                gbt_model, PipelineModel(feature_stages).transform(labelled_df)
            )

    curves = {
        name: typed_literal(values, "array<double>") for name, values in losses.items()
    }
    tree_count = col("id").cast("int")
    best_tree_count = array_position(curves["holdout"], array_min(curves["holdout"]))
    return training_df.sparkSession.range(
        1, gbt_model.getNumTrees + 1, numPartitions=1
    ).select(
        tree_count.alias("tree_count"),
        *(
            lit(row_count).cast("bigint").alias(f"{name}_rows")
            for name, row_count in row_counts.items()
        ),
        *(
            element_at(curve, tree_count).alias(f"{name}_logloss")
            for name, curve in curves.items()
        ),
        tree_count.eqNullSafe(best_tree_count).alias("is_best"),
    )


def compute_risk_bands(scored_df: DataFrame, key: str = "application_id") -> DataFrame:
    """Compare predicted and observed default rates by decile, with decile 1 as the highest risk."""
    # Materialise the scores: sorting reads its input twice (first to sample it) and would score every row both times.
    staged_df = stage_as_parquet(
        scored_df.select(key, LABEL, PROBABILITY_COLUMN), "scores"
    )
    ranked_df = add_row_numbers(staged_df, [desc(PROBABILITY_COLUMN), key], "position")
    decile = expr(
        f"{N_RISK_BANDS} * (position - 1) div {max(ranked_df.count(), 1)} + 1"
    ).cast("int")
    bands_df = ranked_df.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("application_count"),
        F.min(PROBABILITY_COLUMN).alias("min_probability"),
        # Clip the mean to [min, max], since floating-point error can push the mean of equal values outside that range.
        greatest(
            F.min(PROBABILITY_COLUMN),
            least(avg(PROBABILITY_COLUMN), F.max(PROBABILITY_COLUMN)),
        ).alias("mean_probability"),
        F.max(PROBABILITY_COLUMN).alias("max_probability"),
        F.sum(LABEL).alias("default_count"),
        avg(LABEL).alias("default_rate"),
    )
    # Unpartitioned windows are safe here: there are only ten rows.
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    default_count = F.sum("default_count")
    return bands_df.withColumn(
        "captured_share",
        try_divide(
            default_count.over(cumulative_window), default_count.over(full_window)
        ),
    )


def evaluate_cutoffs(scored_df: DataFrame) -> DataFrame:
    """Compute approval metrics for labelled applications scored at or below each whole-percent probability cutoff."""
    probability = col(PROBABILITY_COLUMN)
    is_default = col(LABEL) == 1
    nearest_percent = F.round(probability * 100)
    amount = nan_to_null(col("amount"))
    approval_aggs = {
        "approved_count": F.count("*"),
        "approved_defaults": count_if(is_default),
        "approved_amount": F.sum(amount),
        "amount_at_risk": F.sum(when(is_default, amount)),
    }
    increments_df = (
        filter_labelled(scored_df)
        .groupBy(
            (nearest_percent + (probability > nearest_percent / 100).cast("int"))
            .cast("int")
            .alias("cutoff_percent")
        )
        .agg(*(agg_expr.alias(name) for name, agg_expr in approval_aggs.items()))
    )
    cutoffs_df = create_literal_df(
        scored_df.sparkSession, zip(range(101)), "cutoff_percent int"
    )
    # Unpartitioned windows are safe here: there are only 101 rows.
    cumulative_window = Window.orderBy("cutoff_percent")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = cutoffs_df.join(increments_df, "cutoff_percent", "left").select(
        "cutoff_percent",
        *(
            coalesce(F.sum(name).over(cumulative_window), lit(0)).alias(name)
            for name in approval_aggs
        ),
    )
    application_count = F.max("approved_count").over(full_window)
    return totals_df.select(
        "cutoff_percent",
        application_count.alias("application_count"),
        F.max("approved_defaults").over(full_window).alias("default_count"),
        "approved_count",
        "approved_defaults",
        try_divide("approved_count", application_count).alias("approval_rate"),
        try_divide("approved_defaults", "approved_count").alias(
            "approved_default_rate"
        ),
        "approved_amount",
        "amount_at_risk",
    )


def _score_variants(
    model: PipelineModel, df: DataFrame, replacements: Mapping[str, Column], keep: str
) -> DataFrame:
    """Score each row unchanged (the baseline), and once per ``column_name`` with only that column replaced.

    A replacement equal to the original value is a no-op, so it reuses the baseline score.
    """
    all_variants = typed_literal([_BASELINE_VARIANT, *replacements], "array<string>")
    differing_columns = array(
        *(
            when(~col(name).eqNullSafe(replacement), name)
            for name, replacement in replacements.items()
        )
    )
    changed_column = col("changed")
    exploded_df = df.withColumn(
        "differing", array_compact(differing_columns)
    ).withColumn(
        "changed", explode_outer(array_prepend("differing", _BASELINE_VARIANT))
    )
    feature_values = (
        when(changed_column == name, replacement).otherwise(col(name)).alias(name)
        for name, replacement in replacements.items()
    )
    variant_names = when(
        changed_column == _BASELINE_VARIANT, array_except(all_variants, "differing")
    ).otherwise(array(changed_column))
    scored_df = score(
        model, exploded_df.select(variant_names.alias("names"), keep, *feature_values)
    )
    # The arrays are never empty, but a plain explode makes Catalyst infer filters on all fields and run out of memory.
    return scored_df.select(
        explode_outer("names").alias("column_name"), keep, PROBABILITY_COLUMN
    )


def compute_medians_and_modes(history_df: DataFrame) -> dict[str, float | str | None]:
    """Return the median of each numeric feature and the mode of each text feature."""
    medians_df = medians(history_df, NUMERIC_FEATURES).select(
        "column_name", "global_median"
    )
    return dict(
        medians_df.collect()
        + modes(history_df, TEXT_FEATURES)
        .select("column_name", "global_mode")
        .collect()
    )


def reasons(
    model: PipelineModel,
    applications_df: DataFrame,
    typical_values: Mapping[str, float | str | None],
) -> DataFrame:
    """Compute how much each feature raises an application's default probability, relative to ``typical_values``.

    Each application must appear only once. The feature with the largest increase has ``reason_rank`` 1.
    """
    key = "application_id"
    column_name = col("column_name")
    variants_df = _score_variants(
        model,
        applications_df,
        {feature: lit(value) for feature, value in typical_values.items()},
        key,
    )
    application_window = Window.partitionBy(key)
    baseline_probability = F.max(
        when(column_name == _BASELINE_VARIANT, col(PROBABILITY_COLUMN))
    ).over(application_window)
    effect = col("effect")
    return (
        variants_df.select(
            key,
            column_name,
            baseline_probability.alias(PROBABILITY_COLUMN),
            col(PROBABILITY_COLUMN).alias("typical_probability"),
        )
        .filter(column_name != _BASELINE_VARIANT)
        .withColumn("effect", col(PROBABILITY_COLUMN) - col("typical_probability"))
        .withColumn(
            "reason_rank",
            row_number().over(application_window.orderBy(effect.desc(), column_name)),
        )
    )


def with_permuted_values(
    df: DataFrame, columns: Sequence[str], key: str, seed: int
) -> DataFrame:
    """Add ``donor``, a struct of ``columns`` from another row, using each row as a donor exactly once.

    Rows are ordered by a seeded hash of their unique ``key``, and each takes the next row's values, wrapping around.
    """
    shuffled_df = add_row_numbers(df, [xxhash64(lit(seed), key), key], "position").drop(
        PARTITION_ID_COLUMN
    )
    previous_position = pmod(col("position") - 2, lit(max(shuffled_df.count(), 1))) + 1
    donors_df = shuffled_df.select(
        previous_position.alias("position"), struct(*columns).alias("donor")
    )
    return shuffled_df.join(donors_df, "position").drop("position")


def compute_permutation_importance(
    model: PipelineModel,
    holdout_df: DataFrame,
    columns: Sequence[str] = LOAN_FEATURES,
    seed: int = 42,
) -> DataFrame:
    """Compute the drop in ROC AUC when each raw column is permuted.

    Each row is scored once unchanged and once per column whose value changes, all in a single pass.
    """
    paired_df = with_permuted_values(
        holdout_df.select("application_id", LABEL, *columns),
        columns,
        "application_id",
        seed,
    )
    variants_df = _score_variants(
        model, paired_df, {name: col("donor")[name] for name in columns}, LABEL
    )
    auc_df = checkpoint_df(
        compute_metrics(variants_df, by="column_name").select("column_name", "auc")
    )

    importance = col("base_auc") - col("shuffled_auc")
    rank_window = Window.orderBy(
        desc_nulls_last("importance"), "column_name"
    )  # Only one row per column.
    return (
        reindex_by_column_name(auc_df, columns)
        .select(
            "column_name",
            auc_df.filter(col("column_name") == _BASELINE_VARIANT)
            .select("auc")
            .scalar()
            .alias("base_auc"),
            col("auc").alias("shuffled_auc"),
        )
        .withColumn("importance", importance)
        .withColumn("importance_rank", row_number().over(rank_window))
    )


def compute_fairness_metrics(
    scored_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute decision and error metrics for each value of each attribute, treating null as its own group."""
    is_default = col(LABEL) == 1
    is_flagged = col(PREDICTION_COLUMN) == 1
    repaid_count = col("application_count") - col("default_count")
    return (
        unpivot_columns(
            filter_labelled(scored_df),
            {name: col(name) for name in attributes},
            LABEL,
            PREDICTION_COLUMN,
        )
        .groupBy(
            col("column_name").alias("attribute"), col("value").alias("group_value")
        )
        .agg(
            F.count("*").alias("application_count"),
            count_if(is_default).alias("default_count"),
            count_if(is_flagged & is_default).alias("true_positives"),
            count_if(is_flagged & ~is_default).alias("false_positives"),
        )
        .withColumns(
            {
                "flagged_rate": (col("true_positives") + col("false_positives"))
                / col("application_count"),
                "true_positive_rate": try_divide("true_positives", "default_count"),
                "false_positive_rate": try_divide("false_positives", repaid_count),
            }
        )
    )
