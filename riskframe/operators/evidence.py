"""Weight of evidence (WoE) and information value (IV) for binned loan features. Positive WoE favours repayment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    log,
    size,
    struct,
    when,
)

from riskframe.functions.columns import typed_literal
from riskframe.functions.numbers import nan_to_null
from riskframe.functions.text import duration_months
from riskframe.operators.loan_features import DURATION_FIELDS
from riskframe.operators.ordering import add_running_totals
from riskframe.operators.profiling import unpivot_columns
from riskframe.operators.quantiles import coarsen_values
from riskframe.schemas import LABEL, LOAN_FEATURES, NUMERIC_FEATURES
from riskframe.workspace import stage_as_parquet

# Maps each numeric feature to its cut points in ascending order.
CutPoints = Mapping[str, Sequence[float]]

DECILES = 10
# Added to both class counts of every bin, so that single-class bins have a finite WoE.
SMOOTHING = 0.5

_NUMERIC_COLUMNS = (*NUMERIC_FEATURES, *DURATION_FIELDS.values())


def _numeric_value(name: str) -> Column:
    return nan_to_null(
        col(name) if name in NUMERIC_FEATURES else duration_months(col(name))
    )


def compute_decile_cuts(df: DataFrame) -> dict[str, list[float]]:
    """Compute the distinct exact deciles of each numeric feature and of the two durations in months."""
    unpivoted_df = unpivot_columns(
        df, {name: _numeric_value(name) for name in _NUMERIC_COLUMNS}
    ).dropna()
    coarsened_value = coarsen_values(
        unpivoted_df, df.count(), [decile / DECILES for decile in range(1, DECILES)]
    )
    counts_df = unpivoted_df.groupBy(
        "column_name", coarsened_value.alias("value")
    ).count()
    scaled_rank = DECILES * (col("count_before") + col("count"))
    cuts = (
        F.min(when(scaled_rank >= decile * col("count_total"), col("value")))
        for decile in range(1, DECILES)
    )
    cumulative_df = add_running_totals(counts_df, "column_name", "value", ["count"])
    return dict(
        cumulative_df.groupBy("column_name").agg(array_distinct(array(*cuts))).collect()
    )


def bin_features(
    df: DataFrame,
    cuts: CutPoints,
    *id_columns: str,
    columns: Sequence[str] = LOAN_FEATURES
) -> DataFrame:
    """Return ``(column_name, bin_label, number)`` for each row and feature. Missing values get a null bin label.

    Numeric values are labelled with the number of cut points below them, telephone numbers with 'present',
    and other strings with their own value.
    """

    def build_value_struct(name: str) -> Column:
        text = (
            when(col(name).isNotNull(), "present") if name == "telephone" else col(name)
        )
        number, text = (
            (_numeric_value(name), lit(None))
            if name in _NUMERIC_COLUMNS
            else (lit(None), text)
        )
        return struct(
            number.cast("double").alias("number"), text.cast("string").alias("text")
        )

    number = col("value.number")
    feature_cuts = coalesce(
        typed_literal(dict(cuts), "map<string, array<double>>")[col("column_name")],
        array(),
    )
    numeric_bin = when(
        number.isNotNull(),
        size(F.filter(feature_cuts, lambda cut: cut < number)).cast("string"),
    )
    unpivoted_df = unpivot_columns(
        df, {name: build_value_struct(name) for name in columns}, *id_columns
    )
    return unpivoted_df.select(
        *id_columns,
        "column_name",
        coalesce("value.text", numeric_bin).alias("bin_label"),
        number
    )


def compute_weights_of_evidence(training_df: DataFrame, cuts: CutPoints) -> DataFrame:
    """Return one row per non-empty bin of the labelled data, with its ``woe`` and its feature's ``information_value``.

    Both are null unless both classes occur. Only per-feature totals are broadcast, so categorical features
    can have any number of bins.
    """
    default_count = col("default_count")
    repaid_count = col("repaid_count")
    bins_df = stage_as_parquet(
        bin_features(training_df, cuts, LABEL)
        .groupBy("column_name", "bin_label")
        .agg(
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            count_if(col(LABEL) == 1).alias("default_count"),
            count_if(col(LABEL) == 0).alias("repaid_count"),
        ),
        "bins",
    )
    totals_df = bins_df.groupBy("column_name").agg(
        when(F.sum(default_count) > 0, F.sum(default_count + SMOOTHING)).alias(
            "all_defaults"
        ),
        when(F.sum(repaid_count) > 0, F.sum(repaid_count + SMOOTHING)).alias(
            "all_repaid"
        ),
    )
    default_share = (default_count + SMOOTHING) / col("all_defaults")
    repaid_share = (repaid_count + SMOOTHING) / col("all_repaid")
    woe_df = bins_df.join(broadcast(totals_df), "column_name").withColumn(
        "woe", log(repaid_share / default_share)
    )
    information_value = F.sum((repaid_share - default_share) * col("woe")).alias(
        "information_value"
    )
    iv_df = broadcast(woe_df.groupBy("column_name").agg(information_value))
    return woe_df.join(iv_df, "column_name").drop("all_defaults", "all_repaid")
