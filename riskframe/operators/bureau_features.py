"""Credit features derived from bureau reports.

Reports store their histories as arrays, so every feature is computed from a single row and the whole table takes
one scan and two projections, with no shuffles, joins or Python UDFs. The first projection parses each array of
dates or amounts once. The second consists of *feature groups*, which map feature names to expressions. Catalyst
prunes the arrays and nested Parquet columns that the selected groups do not use.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    datediff,
    floor,
    lit,
    make_ym_interval,
    size,
    sort_array,
    transform,
    try_divide,
    try_element_at,
    when,
)

from riskframe.functions import arrays
from riskframe.functions.columns import extract_history_field, report_field
from riskframe.functions.dates import (
    days_between,
    parse_compact_date,
    parse_date,
    parse_date_time,
    wall_clock,
)
from riskframe.functions.numbers import (
    parse_decimal,
    parse_integer,
    without_currency_marks,
)
from riskframe.operators.bureau_records import get_latest_reports
from riskframe.schemas import BAD_COUNTERS, GOOD_COUNTERS

FeatureGroup = dict[str, Column]
AsOf = datetime | Column

REPORT_KEYS = ("report_id", "application_id")

# Bureau codes, matched exactly.
MISSING_PHONE_PLACEHOLDER = "XXX"
PUBLIC_SERVANT = "PUBLIC SERVANTS"
OPEN = "Open"
CLOSED = "Closed"
PERFORMING = "Performing"
# The substring that an enquiry's reason must contain to count towards each feature.
ENQUIRY_REASONS = {
    "Credit_Scoring_Enquiries": "Credit scoring",
    "Consent_Enquiries": "consent",
    "Application_Enquiries": "application",
}
# Ages use fixed-length months and years; only the delinquency cutoff uses calendar months.
DAYS_PER_MONTH = 30
DAYS_PER_YEAR = 365
RECENT_DELINQUENCY_MONTHS = 6


def select_features(
    reports_df: DataFrame,
    features: Mapping[str, Column],
    keep: Sequence[str] = REPORT_KEYS,
) -> DataFrame:
    """Return one row per report with the ``keep`` columns and the features from one or more groups."""
    enquiry_times = transform(
        extract_history_field("enquiryhistorytop", "daterequested"), parse_date_time
    )
    parsed_cols = {
        "_home_dates": transform(
            extract_history_field("telephonehistory", "homenoupdatedondate"), parse_date
        ),
        "_mobile_dates": transform(
            extract_history_field("telephonehistory", "mobilenoupdatedondate"),
            parse_date,
        ),
        "_job_dates": transform(
            extract_history_field("employmenthistory", "updateondate"), parse_date
        ),
        "_enquiry_times": sort_array(array_compact(enquiry_times)),
        "_period": parse_compact_date(
            report_field("deliquencyinformation", "periodnum")
        ),
    }
    return reports_df.withColumns(parsed_cols).select(
        *keep, *(expr.alias(name) for name, expr in features.items())
    )


def _days_since(date: Column, as_of: AsOf) -> Column:
    return datediff(wall_clock(as_of).cast("date"), date).cast("bigint")


def _count_accounts_where(field: str, value: str) -> Column:
    return arrays.count_where(
        extract_history_field("creditagreementsummary", field), lambda x: x == value
    )


def _count_all_accounts() -> Column:
    return arrays.count_all(
        extract_history_field("creditagreementsummary", "accountstatus")
    )


def credit_health_features() -> FeatureGroup:
    """Build good and bad account totals, the good ratio and guarantor count. Any unparseable counter nulls its total."""
    good_count, bad_count = (
        reduce(
            add,
            (parse_integer(report_field("accountrating", name)) for name in counters),
        )
        for counters in (GOOD_COUNTERS, BAD_COUNTERS)
    )
    return {
        "Total_Good_Accounts": good_count,
        "Total_Bad_Accounts": bad_count,
        "Credit_Health_Ratio": try_divide(good_count, good_count + bad_count),
        "guarantor_count": parse_integer(
            report_field("guarantorcount", "guarantorssecured")
        ),
    }


def phone_recency_features(as_of: AsOf) -> FeatureGroup:
    """Compute days since the latest home and mobile phone updates. Future dates give negative values."""
    return {
        "Days_Since_Home_Update": _days_since(array_max("_home_dates"), as_of),
        "Days_Since_Mobile_Update": _days_since(array_max("_mobile_dates"), as_of),
    }


def phone_presence_features(
    missing_placeholder: str = MISSING_PHONE_PLACEHOLDER,
) -> FeatureGroup:
    """Flag whether any record has a phone number, for each of home, mobile and work."""

    def has_number(field: str) -> Column:
        return arrays.any_where(
            extract_history_field("telephonehistory", field),
            lambda number: number != missing_placeholder,
        )

    return {
        "Has_Home_Phone": has_number("hometelephonenumber"),
        "Has_Mobile_Phone": has_number("mobiletelephonenumber"),
        "Has_Work_Phone": has_number("worktelephonenumber"),
    }


def phone_update_frequency_features(sort_dates: bool = False) -> FeatureGroup:
    """Compute the mean number of days between consecutive phone updates.

    Intervals are signed and follow array order; an unparseable date drops both adjacent intervals.
    With ``sort_dates``, the valid dates are sorted chronologically first.
    """

    def compute_mean_interval(dates: Column) -> Column:
        ordered_dates = sort_array(array_compact(dates)) if sort_dates else dates
        return arrays.mean(
            arrays.consecutive_differences(
                ordered_dates, lambda start, end: datediff(end, start)
            )
        )

    return {
        "Home_Phone_Update_Frequency": compute_mean_interval(col("_home_dates")),
        "Mobile_Phone_Update_Frequency": compute_mean_interval(col("_mobile_dates")),
    }


def employment(as_of: AsOf) -> FeatureGroup:
    """Build latest-job features and distinct job counts. Uses the first record on ties or when all dates are null."""
    occupations = extract_history_field("employmenthistory", "occupation")
    employers = extract_history_field("employmenthistory", "employerdetail")
    has_records = size(occupations) > 0
    latest_date = array_max("_job_dates")
    latest_index = coalesce(
        array_position("_job_dates", latest_date).cast("int"), lit(1)
    )
    return {
        "Latest_Occupation": try_element_at(occupations, latest_index),
        "Latest_Employer": try_element_at(employers, latest_index),
        "Unique_Occupations": when(has_records, arrays.count_distinct(occupations)),
        "Unique_Employers": when(has_records, arrays.count_distinct(employers)),
        "Employment_Update_Recency": _days_since(latest_date, as_of),
        "Is_Public_Servant": arrays.any_where(
            occupations, lambda occupation: occupation == PUBLIC_SERVANT
        ),
    }


def enquiries(as_of: AsOf) -> FeatureGroup:
    """Build credit enquiry features: total and per-reason counts, distinct lenders, recency and frequency."""

    def count_by_reason(substring: str) -> Column:
        reasons = extract_history_field("enquiryhistorytop", "enquiryreason")
        return arrays.count_where(reasons, lambda reason: reason.contains(substring))

    lenders = extract_history_field("enquiryhistorytop", "subscribername")
    return {
        "Total_Enquiries": arrays.count_all(lenders),
        "Recent_Enquiry_Days": days_between(
            array_max("_enquiry_times"), wall_clock(as_of)
        ),
        **{
            name: count_by_reason(substring)
            for name, substring in ENQUIRY_REASONS.items()
        },
        "Unique_Subscribers": arrays.count_distinct(lenders),
        "Avg_Time_Between_Enquiries": arrays.mean(
            arrays.consecutive_differences(col("_enquiry_times"), days_between)
        ),
    }


def delinquency(as_of: AsOf) -> FeatureGroup:
    """Build delinquency features: months in arrears and time since the reported period."""
    arrears = parse_decimal(report_field("deliquencyinformation", "monthsinarrears"))
    period = wall_clock(col("_period"))
    cutoff = wall_clock(as_of) - make_ym_interval(months=lit(RECENT_DELINQUENCY_MONTHS))
    return {
        "monthsinarrears": coalesce(arrears, lit(0.0)),
        "periodnum": period,
        "deliquent_subscriber_name": report_field(
            "deliquencyinformation", "subscribername"
        ),
        "Account_Age": coalesce(
            floor(_days_since(col("_period"), as_of) / DAYS_PER_MONTH), lit(0)
        ),
        "Is_Recently_Delinquent": coalesce(period >= cutoff, lit(False)),
    }


def credit_agreements() -> FeatureGroup:
    """Compute account counts by status, mean balance, total loan duration and the number of distinct lenders."""
    # Use two transforms; a single lambda would strip the string again each time the parser references it.
    stripped_balances = transform(
        extract_history_field("creditagreementsummary", "currentbalanceamt"),
        without_currency_marks,
    )
    balances = transform(stripped_balances, parse_decimal)
    loan_durations = transform(
        extract_history_field("creditagreementsummary", "loanduration"), parse_decimal
    )
    lenders = extract_history_field("creditagreementsummary", "subscribername")
    account_count = _count_all_accounts()
    performing_count = _count_accounts_where("performancestatus", PERFORMING)
    return {
        "Total_Accounts": account_count,
        "Total_Open_Accounts": _count_accounts_where("accountstatus", OPEN),
        "Total_Closed_Accounts": _count_accounts_where("accountstatus", CLOSED),
        "Average_Balance": when(account_count > 0, arrays.mean(balances)).otherwise(
            0.0
        ),
        "Performing_Accounts": performing_count,
        "Non_Performing_Accounts": account_count - performing_count,
        "Total_Loan_Duration": when(account_count > 0, arrays.total(loan_durations)),
        "Subcriber_Name_Count": when(account_count > 0, arrays.count_distinct(lenders)),
    }


def personal_detail_features(as_of: AsOf) -> FeatureGroup:
    """Build applicant demographic features and flags for the presence of contact details."""
    details = report_field("personaldetailssummary")
    return {
        "Age": floor(
            _days_since(parse_date(details["birthdate"]), as_of) / DAYS_PER_YEAR
        ),
        "Gender": details["gender"],
        "Number_of_Dependents": coalesce(parse_integer(details["dependants"]), lit(0)),
        "Residential_Stability": details["residentialaddress1"].isNotNull()
        & details["residentialaddress2"].isNotNull(),
        "has_Contact": details["cellularno"].isNotNull(),
        "Nationality": details["nationality"],
        "Employment_Status": details["employerdetail"],
        "Property_Owned": details["propertyownedtype"],
    }


def account_ratio_features() -> FeatureGroup:
    """Compute the open, closed and performing account ratios. They are null if there are no accounts."""
    account_count = _count_all_accounts()
    return {
        "open_accounts_ratio": try_divide(
            _count_accounts_where("accountstatus", OPEN), account_count
        ),
        "closed_accounts_ratio": try_divide(
            _count_accounts_where("accountstatus", CLOSED), account_count
        ),
        "performing_accounts_ratio": try_divide(
            _count_accounts_where("performancestatus", PERFORMING), account_count
        ),
    }


def all_features(as_of: AsOf) -> FeatureGroup:
    """Return the 47 features of the feature table, in column order."""
    features = {
        **credit_health_features(),
        **phone_recency_features(as_of),
        **phone_presence_features(),
        **phone_update_frequency_features(),
        **employment(as_of),
        **enquiries(as_of),
        **delinquency(as_of),
        **credit_agreements(),
        **personal_detail_features(as_of),
        **account_ratio_features(),
    }
    del features["Latest_Employer"]
    return features


def time_dependent_features(as_of: AsOf) -> FeatureGroup:
    """Return the features that depend on ``as_of``."""
    features = (
        phone_recency_features(as_of)
        | employment(as_of)
        | enquiries(as_of)
        | delinquency(as_of)
    )
    names = (
        "Days_Since_Home_Update",
        "Days_Since_Mobile_Update",
        "Employment_Update_Recency",
        "Recent_Enquiry_Days",
        "Account_Age",
        "Is_Recently_Delinquent",
    )
    return {
        **{name: features[name] for name in names},
        "Age": personal_detail_features(as_of)["Age"],
    }


def feature_table(
    reports_df: DataFrame, as_of: AsOf, keep: Sequence[str] = REPORT_KEYS
) -> DataFrame:
    """Compute all features for every report, as of a fixed timestamp or a timestamp column."""
    return select_features(reports_df, all_features(as_of), keep)


def get_latest_features(reports_df: DataFrame, as_of: AsOf) -> DataFrame:
    """Return one row per application with the ``report_id``, ``pulled_at`` and all features of its latest report.

    Features are much smaller than reports, so they are computed before the deduplication shuffle.
    """
    features = all_features(as_of)
    return get_latest_reports(
        select_features(reports_df, features, (*REPORT_KEYS, "pulled_at")), *features
    )


def get_quantitative_feature_names(features_df: DataFrame) -> list[str]:
    """Return the names of the numeric and boolean features in a feature table."""
    quantitative_types = ("bigint", "double", "boolean")
    return [
        name
        for name, dtype in features_df.dtypes
        if dtype in quantitative_types and name not in REPORT_KEYS
    ]
