"""Univariate feature screening against the default label, and feature drift since training."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    least,
    lit,
    log,
    stddev_pop,
    try_divide,
    when,
)

from riskframe.functions.columns import quoted_column
from riskframe.operators.labels import filter_labelled
from riskframe.operators.ordering import add_running_totals
from riskframe.operators.profiling import (
    reindex_by_column_name,
    get_numeric_columns,
    unpivot_columns,
    unpivot_numeric_columns,
    value_counts,
)
from riskframe.operators.quantiles import coarsen_values
from riskframe.schemas import LABEL
from riskframe.workspace import checkpoint_df

DRIFT_BINS = 10
# Lower bound on a bin's share, to avoid log(0) for empty bins.
MIN_BIN_SHARE = 0.0001


def compute_default_rate_by_level(
    history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute row count, default count and default rate per column level, treating null as its own level."""
    return (
        unpivot_columns(
            filter_labelled(history),
            {name: quoted_column(name) for name in columns},
            LABEL,
        )
        .groupBy("column_name", col("value").alias("level_value"))
        .agg(count("*").alias("row_count"), F.sum(LABEL).alias("default_count"))
        .withColumn("default_rate", col("default_count") / col("row_count"))
    )


def add_cumulative_class_counts(counts: DataFrame, group_col: str) -> DataFrame:
    """Add both classes' running totals to counts per ``group_col`` and ``value``, for ``auc`` and ``ks``."""
    return add_running_totals(counts, group_col, "value", ("class_0", "class_1"))


def auc() -> Column:
    """Aggregate ``add_cumulative_class_counts`` output into the exact ROC AUC, counting ties as half."""
    concordant_pairs = F.sum(
        col("class_1") * (col("class_0_before") + col("class_0") / 2)
    )
    return try_divide(
        concordant_pairs, F.sum("class_0").cast("double") * F.sum("class_1")
    )


def ks() -> Column:
    """Aggregate ``add_cumulative_class_counts`` output into the Kolmogorov-Smirnov statistic."""
    repaid_cdf, default_cdf = (
        try_divide(col(f"{name}_before") + col(name), f"{name}_total")
        for name in ("class_0", "class_1")
    )
    return F.max(F.abs(default_cdf - repaid_cdf))


def compute_ranking_metrics(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the univariate AUC and KS of each numeric column, over labelled rows with a non-null value."""
    counts = value_counts(
        unpivot_numeric_columns(filter_labelled(history), columns, LABEL)
    )
    metrics = (
        add_cumulative_class_counts(counts.drop("global"), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum("class_1").alias("default_count"),
            F.sum("class_0").alias("repaid_count"),
            auc().alias("auc"),
            ks().alias("ks"),
        )
    )
    reindexed = reindex_by_column_name(metrics, columns).fillna(
        0, ["default_count", "repaid_count"]
    )
    return reindexed.withColumnRenamed("column_name", "feature_name")


def compute_label_correlations(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each numeric or boolean column's mean per class and its Pearson correlation with the label."""
    # Floating-point error can give a constant column a tiny variance, so detect constants by min and max.
    both_vary = (F.min("value") < F.max("value")) & (F.min(LABEL) < F.max(LABEL))
    pearson = try_divide(
        covar_pop("value", LABEL), stddev_pop("value") * stddev_pop(LABEL)
    )
    metrics = (
        unpivot_numeric_columns(filter_labelled(history), columns, LABEL)
        .filter(col("value").isNotNull())
        .groupBy("column_name")
        .agg(
            count("*").alias("value_count"),
            *(
                avg(when(col(LABEL) == label, col("value"))).alias(
                    f"class_{label}_mean"
                )
                for label in (0, 1)
            ),
            when(both_vary, pearson).alias("correlation"),
        )
    )
    reindexed = reindex_by_column_name(metrics, columns).fillna(0, ["value_count"])
    return reindexed.withColumnRenamed("column_name", "feature_name")


def _count_baseline_and_recent(
    baseline_values: DataFrame, recent_values: DataFrame, value: Column
) -> DataFrame:
    """Count baseline (``old``) and recent (``new``) rows per column and value, including null."""
    combined = baseline_values.withColumn("is_new", lit(False)).union(
        recent_values.withColumn("is_new", lit(True))
    )
    return combined.groupBy("column_name", value.alias("value")).agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )


def _count_text_bins(
    history: DataFrame, recent: DataFrame, columns: Sequence[str]
) -> DataFrame:
    string_exprs = {name: quoted_column(name).cast("string") for name in columns}
    return _count_baseline_and_recent(
        unpivot_columns(history, string_exprs),
        unpivot_columns(recent, string_exprs),
        col("value"),
    ).drop("value")


def _count_numeric_bins(
    history: DataFrame, recent: DataFrame, columns: Sequence[str]
) -> DataFrame:
    baseline_values = unpivot_numeric_columns(history, columns)
    coarsened_value = coarsen_values(
        baseline_values,
        history.count(),
        [step / DRIFT_BINS for step in range(1, DRIFT_BINS)],
    )
    is_not_null = col("value").isNotNull()
    counts = _count_baseline_and_recent(
        baseline_values, unpivot_numeric_columns(recent, columns), coarsened_value
    )
    non_null_count = when(is_not_null, col("old")).otherwise(0)
    # A value exceeds the k-th decile exactly when at least k/10 of the non-null baseline values are below it.
    decile_index = expr(f"{DRIFT_BINS} * known_before div greatest(known_total, 1)")
    return (
        add_running_totals(
            counts.withColumn("known", non_null_count),
            "column_name",
            "value",
            ["known"],
        )
        .groupBy(
            "column_name",
            when(is_not_null, least(decile_index, lit(DRIFT_BINS - 1))).alias("bin"),
        )
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .drop("bin")
    )


def compute_psi(
    history: DataFrame, recent: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (PSI) of each column between ``history`` and ``recent``.

    Numeric columns are binned at the exact deciles of ``history`` and text columns by value. Missing values
    get their own bin. ``unseen_count`` is the number of recent rows in bins that are empty in ``history``.
    """
    numeric_cols = [name for name in get_numeric_columns(history) if name in columns]
    text_cols = [name for name in columns if name not in numeric_cols]
    bin_dfs = [
        count_bins(history, recent, names)
        for count_bins, names in (
            (_count_numeric_bins, numeric_cols),
            (_count_text_bins, text_cols),
        )
        if names
    ]

    # The bins of any one column cover every row, so the totals need no extra scan of either table.
    bin_counts = checkpoint_df(reduce(DataFrame.union, bin_dfs))
    totals = (
        bin_counts.filter(col("column_name") == columns[0])
        .agg(F.sum("old"), F.sum("new"))
        .first()
    )

    def compute_bin_share(count_col: str, total: int | None) -> Column:
        raw_share = try_divide(count_col, lit(total or 0))
        return when(raw_share < MIN_BIN_SHARE, MIN_BIN_SHARE).otherwise(raw_share)

    baseline_share, recent_share = map(compute_bin_share, ("old", "new"), totals)
    metrics = bin_counts.groupBy("column_name").agg(
        count("*").alias("bin_count"),
        F.sum(
            (recent_share - baseline_share) * log(recent_share / baseline_share)
        ).alias("psi"),
        F.sum(when(col("old") == 0, col("new"))).alias("unseen_count"),
    )
    return reindex_by_column_name(metrics, columns).fillna(
        0, ["bin_count", "unseen_count"]
    )
