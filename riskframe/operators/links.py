"""Link applications that share phone numbers, which may indicate a repeat applicant or a fraud ring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
)

from riskframe.operators.bureau_records import field_values_array
from riskframe.operators.components import SINGLE_TASK_EDGE_LIMIT, connected_components
from riskframe.operators.joins import find_hot_keys, lookup
from riskframe.schemas import PHONE_FIELDS
from riskframe.workspace import stage_as_parquet


def link_applications(
    reports_df: DataFrame, single_task_limit: int = SINGLE_TASK_EDGE_LIMIT
) -> DataFrame:
    """Return each application with the minimum ID and size of its connected component, linked by phone number.

    Values without a digit are ignored. Applications sharing a number are linked only to the one with the
    smallest ID, so the edge count is linear rather than quadratic in the reports that share it.
    """
    phone_arrays = [
        field_values_array("telephonehistory", field) for field in PHONE_FIELDS
    ]
    phone_values = array_distinct(
        concat(
            *phone_arrays, field_values_array("personaldetailssummary", "cellularno")
        )
    )
    valid_reports_df = reports_df.filter(col("application_id").isNotNull())
    raw_phones_df = valid_reports_df.select(
        "application_id", explode(phone_values).alias("number")
    )
    phones_df = stage_as_parquet(
        raw_phones_df.filter(col("number").rlike("[0-9]")), "holdings"
    )

    shared_phones_df = stage_as_parquet(
        phones_df.groupBy("number")
        .agg(F.min("application_id").alias("first"), count("*").alias("count"))
        .filter(col("count") > 1),
        "shared-numbers",
    )
    linked_df = lookup(
        phones_df,
        shared_phones_df.drop("count"),
        "number",
        "inner",
        find_hot_keys(shared_phones_df, "number"),
    )
    edges_df = linked_df.select("first", "application_id").toDF("a", "b")

    members_df = stage_as_parquet(
        connected_components(edges_df, single_task_limit).toDF(
            "application_id", "component"
        ),
        "members",
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("application_id").alias("group_id"), count("*").alias("group_size")
    )
    hot_components_df = find_hot_keys(
        groups_df.withColumnRenamed("group_size", "count"), "component"
    )
    return (
        valid_reports_df.select("application_id")
        .distinct()
        .join(
            lookup(members_df, groups_df, "component", "inner", hot_components_df),
            "application_id",
            "left",
        )
        .select(
            "application_id",
            coalesce("group_id", "application_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
