"""DuckDB SQL equivalents of the queries in ``plans.bureau``.

Features are computed with aggregations and window functions over unnested history records, providing
an independent check of the array expressions that the library uses.
"""

from riskframe.plans.common_sql import (
    compact_date,
    currency,
    date,
    date_time,
    days_between,
    decimal,
    integer,
    union_all,
)
from riskframe.schemas import (
    BAD_COUNTERS,
    GOOD_COUNTERS,
    HISTORY_SECTIONS,
    REPORT_SECTIONS,
)

_AS_OF_TIMESTAMP = "TIMESTAMP '2024-02-01 12:00:00'"
_SINGLE_RECORD_SECTIONS = [
    section for section in REPORT_SECTIONS if section not in HISTORY_SECTIONS
]


def _records(section: str) -> str:
    """Return SQL that unnests a section with ``record_no``; single-record sections always yield one row per report."""
    records = section if section in HISTORY_SECTIONS else f"[{section}]"
    return f"""(
        SELECT report_id, application_id, as_of, record_no::INTEGER AS record_no, item.*
        FROM (SELECT *, unnest({records}) AS item, generate_subscripts({records}, 1) - 1 AS record_no FROM reports)
    )"""


def _with_reports_cte(query: str, as_of: str = _AS_OF_TIMESTAMP) -> str:
    return f"""
WITH reports AS (
    SELECT report_id, application_id, pulled_at, {as_of} AS as_of, sections.*
    FROM (SELECT *, data.consumerfullcredit AS sections FROM bureau_reports)
),
latest AS (
    SELECT application_id, report_id, pulled_at FROM bureau_reports WHERE application_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY pulled_at DESC, report_id DESC) = 1
)
SELECT * FROM ({query})
"""


def _aggregate_per_report(agg_exprs: str, records_sql: str) -> str:
    return f"""
    SELECT report_id, reports.application_id, {agg_exprs}
    FROM (SELECT report_id, application_id FROM reports) AS reports LEFT JOIN {records_sql} USING (report_id)
    GROUP BY report_id, reports.application_id
    """


_CREDIT_HEALTH = f"""
    SELECT report_id, application_id,
           {" + ".join(map(integer, GOOD_COUNTERS))} AS Total_Good_Accounts,
           {" + ".join(map(integer, BAD_COUNTERS))} AS Total_Bad_Accounts,
           Total_Good_Accounts / nullif(Total_Good_Accounts + Total_Bad_Accounts, 0) AS Credit_Health_Ratio,
           {integer("guarantorssecured")} AS guarantor_count
    FROM (SELECT report_id, application_id, accountrating.*, guarantorcount.* FROM reports)
"""

_PHONES = f"""(
    SELECT *, lag(home) OVER in_list AS home_before, lag(mobile) OVER in_list AS mobile_before
    FROM (
        SELECT *, {date("homenoupdatedondate")} AS home, {date("mobilenoupdatedondate")} AS mobile
        FROM {_records("telephonehistory")}
    )
    WINDOW in_list AS (PARTITION BY report_id ORDER BY record_no)
)"""
_PHONE_RECENCY = _aggregate_per_report(
    f"""min({days_between("home", "as_of")}) AS Days_Since_Home_Update,
        min({days_between("mobile", "as_of")}) AS Days_Since_Mobile_Update""",
    _PHONES,
)
_PHONE_PRESENCE = _aggregate_per_report(
    """count(*) FILTER (hometelephonenumber <> 'XXX') > 0 AS Has_Home_Phone,
       count(*) FILTER (mobiletelephonenumber <> 'XXX') > 0 AS Has_Mobile_Phone,
       count(*) FILTER (worktelephonenumber <> 'XXX') > 0 AS Has_Work_Phone""",
    _PHONES,
)
_PHONE_FREQUENCY = _aggregate_per_report(
    f"""avg({days_between("home_before", "home")}) AS Home_Phone_Update_Frequency,
        avg({days_between("mobile_before", "mobile")}) AS Mobile_Phone_Update_Frequency""",
    _PHONES,
)

_EMPLOYMENT = _aggregate_per_report(
    f"""first(occupation ORDER BY updated DESC NULLS LAST, record_no) AS Latest_Occupation,
        first(employerdetail ORDER BY updated DESC NULLS LAST, record_no) AS Latest_Employer,
        if(count(record_no) > 0, count(DISTINCT occupation), NULL) AS Unique_Occupations,
        if(count(record_no) > 0, count(DISTINCT employerdetail), NULL) AS Unique_Employers,
        min({days_between("updated", "as_of")}) AS Employment_Update_Recency,
        count(*) FILTER (occupation = 'PUBLIC SERVANTS') > 0 AS Is_Public_Servant""",
    f"(SELECT *, {date('updateondate')} AS updated FROM {_records('employmenthistory')})",
)

_ENQUIRIES = _aggregate_per_report(
    f"""count(record_no) AS Total_Enquiries,
        min({days_between("asked", "as_of")}) AS Recent_Enquiry_Days,
        count(*) FILTER (contains(enquiryreason, 'Credit scoring')) AS Credit_Scoring_Enquiries,
        count(*) FILTER (contains(enquiryreason, 'consent')) AS Consent_Enquiries,
        count(*) FILTER (contains(enquiryreason, 'application')) AS Application_Enquiries,
        count(DISTINCT subscribername) AS Unique_Subscribers,
        avg({days_between("asked_before", "asked")}) AS Avg_Time_Between_Enquiries""",
    f"""(
        SELECT *, lag(asked) OVER (PARTITION BY report_id ORDER BY asked) AS asked_before
        FROM (SELECT *, {date_time("daterequested")} AS asked FROM {_records("enquiryhistorytop")})
    )""",
)

_DELINQUENCY = f"""
    SELECT report_id, application_id, coalesce({decimal("monthsinarrears")}, 0) AS monthsinarrears,
           period AS periodnum, subscribername AS deliquent_subscriber_name,
           coalesce(floor({days_between("period", "as_of")} / 30), 0)::BIGINT AS Account_Age,
           coalesce(period >= as_of - INTERVAL 6 MONTH, false) AS Is_Recently_Delinquent
    FROM (SELECT *, {compact_date("periodnum")} AS period FROM {_records("deliquencyinformation")})
"""

_AGREEMENTS = _aggregate_per_report(
    f"""count(record_no) AS Total_Accounts,
        count(*) FILTER (accountstatus = 'Open') AS Total_Open_Accounts,
        count(*) FILTER (accountstatus = 'Closed') AS Total_Closed_Accounts,
        if(Total_Accounts > 0, avg({currency("currentbalanceamt")}), 0) AS Average_Balance,
        count(*) FILTER (performancestatus = 'Performing') AS Performing_Accounts,
        count(record_no) FILTER (performancestatus IS DISTINCT FROM 'Performing') AS Non_Performing_Accounts,
        if(Total_Accounts > 0, coalesce(sum({decimal("loanduration")}), 0), NULL) AS Total_Loan_Duration,
        if(Total_Accounts > 0, count(DISTINCT subscribername), NULL) AS Subcriber_Name_Count""",
    _records("creditagreementsummary"),
)

_PERSONAL = f"""
    SELECT report_id, application_id, floor({days_between(date("birthdate"), "as_of")} / 365)::BIGINT AS Age,
           gender AS Gender, coalesce({integer("dependants")}, 0) AS Number_of_Dependents,
           residentialaddress1 || residentialaddress2 IS NOT NULL AS Residential_Stability,
           cellularno IS NOT NULL AS has_Contact, nationality AS Nationality,
           employerdetail AS Employment_Status, propertyownedtype AS Property_Owned
    FROM {_records("personaldetailssummary")}
"""

_RATIOS = _aggregate_per_report(
    """count(*) FILTER (accountstatus = 'Open') / nullif(count(record_no), 0) AS open_accounts_ratio,
       count(*) FILTER (accountstatus = 'Closed') / nullif(count(record_no), 0) AS closed_accounts_ratio,
       count(*) FILTER (performancestatus = 'Performing') / nullif(count(record_no), 0) AS performing_accounts_ratio""",
    _records("creditagreementsummary"),
)

_FEATURE_JOINS = " ".join(
    f"JOIN (SELECT * EXCLUDE (application_id) FROM ({feature_sql})) USING (report_id)"
    for feature_sql in (
        _PHONE_RECENCY,
        _PHONE_PRESENCE,
        _PHONE_FREQUENCY,
        _EMPLOYMENT,
        _ENQUIRIES,
        _DELINQUENCY,
        _AGREEMENTS,
        _PERSONAL,
        _RATIOS,
    )
)
_FEATURES = (
    f"SELECT * EXCLUDE (Latest_Employer) FROM ({_CREDIT_HEALTH}) {_FEATURE_JOINS}"
)
_LATEST_FEATURES = (
    f"SELECT * FROM latest JOIN ({_FEATURES}) USING (application_id, report_id)"
)
# The all-null placeholder row keeps every feature in the result when there are no reports; aggregates ignore it.
_LATEST_VALUES = f"""
    FROM (
        SELECT application_id, COLUMNS(* EXCLUDE (
            application_id, report_id, pulled_at, periodnum, Latest_Occupation, deliquent_subscriber_name,
            Gender, Nationality, Employment_Status, Property_Owned
        ))::DOUBLE
        FROM ({_LATEST_FEATURES} UNION ALL BY NAME SELECT NULL::BIGINT AS application_id)
    ) UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (application_id))))
"""

CREDIT_HEALTH_SQL = _with_reports_cte(_CREDIT_HEALTH)
PHONE_RECENCY_SQL = _with_reports_cte(_PHONE_RECENCY)
PHONE_PRESENCE_SQL = _with_reports_cte(_PHONE_PRESENCE)
PHONE_UPDATE_FREQUENCY_SQL = _with_reports_cte(_PHONE_FREQUENCY)
EMPLOYMENT_FEATURES_SQL = _with_reports_cte(_EMPLOYMENT)
ENQUIRY_FEATURES_SQL = _with_reports_cte(_ENQUIRIES)
DELINQUENCY_FEATURES_SQL = _with_reports_cte(_DELINQUENCY)
CREDIT_AGREEMENT_FEATURES_SQL = _with_reports_cte(_AGREEMENTS)
PERSONAL_DETAILS_SQL = _with_reports_cte(_PERSONAL)
ACCOUNT_RATIOS_SQL = _with_reports_cte(_RATIOS)
BUREAU_FEATURES_SQL = _with_reports_cte(_FEATURES)
BUREAU_FEATURE_UPSERT_SQL = _with_reports_cte(_LATEST_FEATURES)

BUREAU_FEATURES_AT_PULL_SQL = _with_reports_cte(
    f"""
    SELECT report_id, features.application_id, pulled_at, Days_Since_Home_Update, Days_Since_Mobile_Update,
           Employment_Update_Recency, Recent_Enquiry_Days, Account_Age, Is_Recently_Delinquent, Age
    FROM ({_FEATURES}) AS features JOIN bureau_reports USING (report_id)
    """,
    as_of="pulled_at",
)

_FLAT_FIELDS = ", ".join(
    f"{section}.{field} AS {section}_{field}"
    for section in _SINGLE_RECORD_SECTIONS
    for field in REPORT_SECTIONS[section]
)
JSON_FLATTEN_SQL = _with_reports_cte(
    f"SELECT report_id, application_id, {_FLAT_FIELDS}, {', '.join(HISTORY_SECTIONS)} FROM reports"
)

HISTORY_UNNEST_SQL = _with_reports_cte(
    " UNION ALL BY NAME ".join(
        f"""SELECT report_id, application_id, '{section}' AS history, * EXCLUDE (report_id, application_id, as_of)
            FROM {_records(section)}"""
        for section in HISTORY_SECTIONS
    )
)

_DATE_FIELDS = (
    ("telephonehistory", "homenoupdatedondate", date),
    ("telephonehistory", "mobilenoupdatedondate", date),
    ("employmenthistory", "updateondate", date),
    ("enquiryhistorytop", "daterequested", date_time),
    ("deliquencyinformation", "periodnum", compact_date),
    ("personaldetailssummary", "birthdate", date),
)
_NUMBER_FIELDS = (
    *(("accountrating", counter, integer) for counter in GOOD_COUNTERS + BAD_COUNTERS),
    ("guarantorcount", "guarantorssecured", integer),
    ("personaldetailssummary", "dependants", integer),
    ("deliquencyinformation", "monthsinarrears", decimal),
    ("creditagreementsummary", "loanduration", decimal),
    ("creditagreementsummary", "currentbalanceamt", currency),
)

PARSE_DATES_SQL = _with_reports_cte(
    union_all(
        f"""SELECT report_id, '{field}' AS field_name, record_no, {field} AS raw_text, {parse(field)} AS parsed_at
            FROM {_records(section)} WHERE {field} IS NOT NULL"""
        for section, field, parse in _DATE_FIELDS
    )
)

PARSE_CURRENCY_SQL = _with_reports_cte(f"""
    SELECT report_id, record_no, currentbalanceamt AS raw_text, {currency("currentbalanceamt")} AS balance
    FROM {_records("creditagreementsummary")}
""")

VALIDATE_BUREAU_REPORTS_SQL = _with_reports_cte(
    union_all(
        f"""SELECT '{field}' AS field_name, count(*) AS checked_count, count(*) - count({field}) AS null_count,
                   count(*) FILTER (invalid) AS invalid_count,
                   count(DISTINCT report_id) FILTER (invalid) AS invalid_reports
            FROM (SELECT *, {field} IS NOT NULL AND {parse(field)} IS NULL AS invalid FROM {_records(section)})"""
        for section, field, parse in _NUMBER_FIELDS + _DATE_FIELDS
    )
)

LENDER_EXPOSURE_SQL = _with_reports_cte(f"""
    SELECT subscribername, count(DISTINCT application_id) AS application_count, count(*) AS account_count,
           count(*) FILTER (accountstatus = 'Open') AS open_accounts,
           avg((performancestatus IS DISTINCT FROM 'Performing')::INTEGER) AS non_performing_share,
           coalesce(sum({currency("currentbalanceamt")}), 0) AS total_balance
    FROM {_records("creditagreementsummary")} SEMI JOIN latest USING (report_id) GROUP BY ALL
""")

LENDER_DEFAULT_RATES_SQL = _with_reports_cte("""
    SELECT *, default_rate / nullif(sum(default_count) OVER () / sum(application_count) OVER (), 0) AS lift
    FROM (
        SELECT deliquencyinformation.subscribername AS deliquent_subscriber_name, count(*) AS application_count,
               sum(defaulted)::BIGINT AS default_count, avg(defaulted) AS default_rate
        FROM reports SEMI JOIN latest USING (report_id) JOIN loan_history USING (application_id)
        WHERE defaulted IN (0, 1) GROUP BY ALL
    )
""")

FREQUENT_BUREAU_LEVELS_SQL = _with_reports_cte(
    union_all(
        f"""SELECT '{field}' AS field_name, {field} AS level_value, count(*) AS approx_count,
                   (sum(count(*)) OVER ())::BIGINT AS value_count
            FROM {_records(section)} WHERE {field} IS NOT NULL GROUP BY {field}
            QUALIFY 200 * approx_count >= value_count"""
        for section, field in (
            ("employmenthistory", "employerdetail"),
            ("employmenthistory", "occupation"),
            ("creditagreementsummary", "subscribername"),
        )
    )
)

BUREAU_FEATURE_SCREENING_SQL = _with_reports_cte(f"""
    SELECT feature_name, count(x) AS value_count,
           avg(x) FILTER (defaulted = 0) AS class_0_mean, avg(x) FILTER (defaulted = 1) AS class_1_mean,
           nullif(corr(x, defaulted), 'NaN'::DOUBLE) AS correlation
    FROM ({_LATEST_VALUES}) LEFT JOIN loan_history USING (application_id)
    WHERE defaulted IN (0, 1) OR application_id IS NULL GROUP BY ALL
""")

BUREAU_FEATURE_CORRELATIONS_SQL = _with_reports_cte(f"""
    WITH cells AS MATERIALIZED ({_LATEST_VALUES})
    SELECT a.feature_name AS feature_a, b.feature_name AS feature_b, count(a.x + b.x) AS pair_count,
           nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
    FROM cells AS a
    JOIN cells AS b ON a.application_id IS NOT DISTINCT FROM b.application_id AND a.feature_name < b.feature_name
    GROUP BY ALL
""")
