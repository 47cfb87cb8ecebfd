"""Vintage analysis: cumulative defaults over time for each monthly cohort of applications."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    months_between,
    sequence,
    when,
)

from riskframe.functions.dates import month_label, month_start
from riskframe.operators.labels import has_defaulted
from riskframe.schemas import LABEL
from riskframe.workspace import checkpoint_df


def _months_since_vintage(timestamp: Column) -> Column:
    return months_between(month_start(timestamp), "vintage").cast("int")


def compute_default_vintages(applications: DataFrame, notices: DataFrame) -> DataFrame:
    """Compute defaults by submission month (vintage) and months since, up to the last observed month.

    Applications are deduplicated, and notices for unknown applications are ignored. An application whose
    latest label is 1 defaults in the month of its earliest notice with label 1, but not before its vintage.
    """
    application_vintages = applications.groupBy("application_id").agg(
        month_start(F.min("submitted_at")).alias("vintage")
    )
    first_default_at = F.min(when(col(LABEL) == 1, col("reported_at")))
    outcomes = notices.groupBy("application_id").agg(
        when(has_defaulted(), first_default_at).alias("defaulted_at"),
        F.max("reported_at").alias("last_notice"),
    )
    months_to_default = _months_since_vintage(col("defaulted_at"))
    # After this aggregation, the row count is bounded by the date range rather than the input size.
    vintage_counts = checkpoint_df(
        application_vintages.join(outcomes, "application_id", "left")
        .groupBy(
            "vintage",
            when(months_to_default < 0, 0)
            .otherwise(months_to_default)
            .alias("months_since"),
        )
        .agg(
            count("*").alias("new_defaults"),
            month_start(F.max("last_notice")).alias("last_notice"),
        )
    )
    last_month = vintage_counts.select(
        F.max(greatest("vintage", "last_notice"))
    ).scalar()
    month_spine = (
        vintage_counts.groupBy("vintage")
        .agg(F.sum("new_defaults").alias("application_count"))
        .withColumn("last_age", _months_since_vintage(last_month))
        .withColumn("months_since", explode(sequence(lit(0), "last_age")))
    )
    cumulative_defaults = F.sum("new_defaults").over(
        Window.partitionBy("vintage").orderBy("months_since")
    )
    return (
        month_spine.join(vintage_counts, ["vintage", "months_since"], "left")
        .fillna(0, "new_defaults")
        .select(
            month_label(col("vintage")).alias("vintage"),
            "months_since",
            "application_count",
            "new_defaults",
            cumulative_defaults.alias("cumulative_defaults"),
            (cumulative_defaults / col("application_count")).alias(
                "cumulative_default_rate"
            ),
        )
    )
