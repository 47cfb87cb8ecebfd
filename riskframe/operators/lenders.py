"""Bureau report metrics aggregated by lender, employer and occupation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    try_divide,
    when,
    year,
)

from riskframe.functions.columns import extract_history_field, report_field
from riskframe.functions.dates import parse_date_time
from riskframe.functions.numbers import parse_currency
from riskframe.operators.bureau_features import OPEN, PERFORMING
from riskframe.operators.bureau_records import explode_fields, get_latest_reports
from riskframe.operators.labels import filter_labelled
from riskframe.operators.profiling import SKETCH_LOG2_REGISTERS
from riskframe.schemas import LABEL
from riskframe.workspace import checkpoint_df

# Maps each categorical text field to the report history section that contains it.
CATEGORY_FIELDS = {
    "employerdetail": "employmenthistory",
    "occupation": "employmenthistory",
    "subscribername": "creditagreementsummary",
}
MIN_FREQUENT_SHARE = 0.005


def compute_lender_exposure(reports_df: DataFrame) -> DataFrame:
    """Aggregate applications, accounts and balances per lender, using each application's latest report."""
    fields = (
        "subscribername",
        "accountstatus",
        "performancestatus",
        "currentbalanceamt",
    )
    accounts = arrays_zip(
        *(report_field("creditagreementsummary", name).alias(name) for name in fields)
    )
    is_non_performing = ~col("performancestatus").eqNullSafe(PERFORMING)
    return (
        get_latest_reports(reports_df, accounts.alias("accounts"))
        .select("application_id", inline("accounts"))
        .groupBy("subscribername")
        .agg(
            count_distinct("application_id").alias("application_count"),
            count("*").alias("account_count"),
            count_if(col("accountstatus") == OPEN).alias("open_accounts"),
            (count_if(is_non_performing) / count("*")).alias("non_performing_share"),
            coalesce(F.sum(parse_currency(col("currentbalanceamt"))), lit(0.0)).alias(
                "total_balance"
            ),
        )
    )


def compute_lender_default_rates(
    history_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Compute the historical default rate by the lender that reported arrears, and its lift over the overall rate."""
    lender = report_field("deliquencyinformation", "subscribername").alias(
        "deliquent_subscriber_name"
    )
    lender_counts_df = checkpoint_df(
        filter_labelled(history_df)
        .join(get_latest_reports(reports_df, lender), "application_id")
        .groupBy("deliquent_subscriber_name")
        .agg(count("*").alias("application_count"), F.sum(LABEL).alias("default_count"))
    )
    default_rate = col("default_count") / col("application_count")
    overall_rate = lender_counts_df.select(
        F.sum("default_count") / F.sum("application_count")
    ).scalar()
    return lender_counts_df.withColumns(
        {"default_rate": default_rate, "lift": try_divide(default_rate, overall_rate)}
    )


def compute_lender_reach(reports_df: DataFrame) -> DataFrame:
    """Count each lender's enquiries and approximate distinct applications (HyperLogLog), per year and for 'all' years."""
    enquiries = arrays_zip(
        *(
            report_field("enquiryhistorytop", name).alias(name)
            for name in ("subscribername", "daterequested")
        )
    )
    yearly_df = (
        reports_df.filter(col("application_id").isNotNull())
        .select("application_id", inline(enquiries))
        .filter(col("subscribername").isNotNull())
        .groupBy(
            "subscribername", year(parse_date_time(col("daterequested"))).alias("year")
        )
        .agg(
            count("*").alias("enquiries"),
            hll_sketch_agg("application_id", SKETCH_LOG2_REGISTERS).alias("sketch"),
        )
    )
    periods = when(
        col("year").isNotNull(), array(col("year").cast("string"), lit("all"))
    )
    return (
        yearly_df.withColumn("enquiry_year", explode(periods))
        .groupBy("subscribername", "enquiry_year")
        .agg(
            F.sum("enquiries").alias("enquiry_count"),
            least(
                hll_sketch_estimate(hll_union_agg("sketch")), F.sum("enquiries")
            ).alias("approx_applications"),
        )
    )


def find_frequent_levels(
    reports_df: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return the values with a relative frequency of at least ``min_share`` in each of ``CATEGORY_FIELDS``.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch here.
    """
    values_df = explode_fields(
        reports_df,
        {
            name: extract_history_field(section, name)
            for name, section in CATEGORY_FIELDS.items()
        },
    )
    counts_df = values_df.groupBy("field_name", col("value").alias("level_value")).agg(
        count("*").alias("approx_count")
    )
    field_totals_df = counts_df.groupBy("field_name").agg(
        F.sum("approx_count").alias("value_count")
    )
    return counts_df.join(broadcast(field_totals_df), "field_name").filter(
        col("approx_count") / col("value_count") >= min_share
    )
