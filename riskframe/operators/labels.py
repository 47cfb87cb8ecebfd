"""Derive loan default labels from outcome notices and filter to labelled rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, when

from riskframe.functions.columns import quoted_column
from riskframe.operators.joins import BROADCAST_ROW_LIMIT, lookup
from riskframe.schemas import LABEL


def filter_labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(quoted_column(label).isin(0, 1))


def deduplicate_applications(applications_df: DataFrame) -> DataFrame:
    """Deduplicate on ``application_id``. Rows with the same ID are exact duplicates, so any one can be kept."""
    return applications_df.dropDuplicates(["application_id"])


def class_counts(label: str = LABEL) -> list[Column]:
    """Return the aggregate expressions ``class_0`` and ``class_1``, which count the rows in each class."""
    return [count_if(col(label) == value).alias(f"class_{value}") for value in (0, 1)]


def has_defaulted(label: str = LABEL) -> Column:
    """Return an aggregate that is true if the latest notice labelled 0 or 1 is a default. Ties count as a default."""
    last_repaid_at, last_default_at = (
        F.max(when(quoted_column(label) == value, col("reported_at")))
        for value in (0, 1)
    )
    return coalesce(last_default_at >= last_repaid_at, last_default_at.isNotNull())


def get_latest_labels(notices_df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return each application's label from its latest notice labelled 0 or 1."""
    return (
        filter_labelled(notices_df, label)
        .groupBy("application_id")
        .agg(has_defaulted(label).cast("int").alias(label))
    )


def attach_labels(
    applications_df: DataFrame, notices_df: DataFrame | None = None, label: str = LABEL
) -> DataFrame:
    """Add each application's ``label``, or null if it has none. An existing label column takes precedence."""
    if label in applications_df.columns:
        return applications_df
    if notices_df is None or label not in notices_df.columns:
        raise ValueError(
            f"Neither the applications nor the notices have a '{label}' column."
        )
    latest_labels_df = get_latest_labels(notices_df, label)
    if notices_df.count() <= BROADCAST_ROW_LIMIT:
        return applications_df.join(
            broadcast(latest_labels_df), "application_id", "left"
        )
    return lookup(applications_df, latest_labels_df, "application_id")


def deduplicate_and_label(
    applications_df: DataFrame, notices_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate applications and join their labels. Use ``how='left'`` to keep unlabelled applications.

    Deduplicating first removes any hot keys before the join.
    """
    return deduplicate_applications(applications_df).join(
        get_latest_labels(notices_df), "application_id", how
    )
