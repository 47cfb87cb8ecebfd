"""Flatten nested bureau reports and validate their values."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from riskframe.functions import arrays
from riskframe.functions.columns import (
    quoted_column,
    extract_history_field,
    report_field,
)
from riskframe.functions.dates import (
    parse_compact_date,
    parse_date,
    parse_date_time,
    wall_clock,
)
from riskframe.functions.numbers import parse_currency, parse_decimal, parse_integer
from riskframe.operators.joins import latest_per_key
from riskframe.schemas import HISTORY_SECTIONS, REPORT_SECTIONS

Parsers = Mapping[tuple[str, str], Callable[[Column], Column]]

# Sort key for an application's reports; the report with the highest key is the latest.
REPORT_ORDER = ("pulled_at", "report_id")

# Parser for each typed report field, keyed by (section, field).
DATE_FIELDS: Parsers = {
    ("telephonehistory", "homenoupdatedondate"): parse_date,
    ("telephonehistory", "mobilenoupdatedondate"): parse_date,
    ("employmenthistory", "updateondate"): parse_date,
    ("enquiryhistorytop", "daterequested"): parse_date_time,
    ("deliquencyinformation", "periodnum"): parse_compact_date,
    ("personaldetailssummary", "birthdate"): parse_date,
}
NUMBER_FIELDS: Parsers = {
    **{
        ("accountrating", counter): parse_integer
        for counter in REPORT_SECTIONS["accountrating"]
    },
    ("guarantorcount", "guarantorssecured"): parse_integer,
    ("personaldetailssummary", "dependants"): parse_integer,
    ("deliquencyinformation", "monthsinarrears"): parse_decimal,
    ("creditagreementsummary", "loanduration"): parse_decimal,
    ("creditagreementsummary", "currentbalanceamt"): parse_currency,
}
TYPED_FIELDS: Parsers = {**NUMBER_FIELDS, **DATE_FIELDS}


def get_latest_reports(reports_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest report for each application.

    Only ``columns``, the application ID and the two ordering columns are shuffled.
    """
    keyed_df = reports_df.filter(col("application_id").isNotNull())
    projected_df = keyed_df.select("application_id", "report_id", "pulled_at", *columns)
    return latest_per_key(projected_df, "application_id", REPORT_ORDER)


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten struct fields into columns named by their path. Arrays are left intact."""

    def flatten_column(column: Column, data_type: object, name: str) -> list[Column]:
        if not isinstance(data_type, StructType):
            return [column.alias(name)]
        return [
            leaf
            for field in data_type
            for leaf in flatten_column(
                column[field.name], field.dataType, name + separator + field.name
            )
        ]

    return df.select(
        [
            leaf
            for field in df.schema
            for leaf in flatten_column(
                quoted_column(field.name), field.dataType, field.name
            )
        ]
    )


def flatten_reports(reports_df: DataFrame) -> DataFrame:
    """Flatten reports to one column per field of the single-record sections and one column per history."""
    sections = [
        *(name for name in REPORT_SECTIONS if name not in HISTORY_SECTIONS),
        *HISTORY_SECTIONS,
    ]
    return flatten(
        reports_df.select("report_id", "application_id", *map(report_field, sections))
    )


def build_report_overview(reports_df: DataFrame) -> DataFrame:
    """Select the single-record fields without section prefixes, plus the record count of each history."""
    fields = [
        report_field(section, name)
        for section, names in REPORT_SECTIONS.items()
        if section not in HISTORY_SECTIONS
        for name in names
    ]
    record_counts = [
        arrays.count_all(
            extract_history_field(history, REPORT_SECTIONS[history][0])
        ).alias(f"{history}_records")
        for history in HISTORY_SECTIONS
    ]
    return reports_df.select("application_id", *fields, *record_counts)


def unnest_histories(reports_df: DataFrame) -> DataFrame:
    """Explode the four histories into one row per record, with its array index, in a single scan."""
    histories = array(
        *(
            struct(
                lit(name).alias("history"), _align_history_schema(name).alias("records")
            )
            for name in HISTORY_SECTIONS
        )
    )
    keys = ("report_id", "application_id")
    return (
        reports_df.select(*keys, inline(histories))
        .select(*keys, "history", posexplode("records").alias("record_no", "record"))
        .select(*keys, "history", "record_no", "record.*")
    )


def _align_history_schema(history: str) -> Column:
    """Align a history's records to the combined schema of all histories, filling missing fields with nulls."""
    all_fields = dict.fromkeys(
        name for section in HISTORY_SECTIONS for name in REPORT_SECTIONS[section]
    )
    empty_array = array().cast("array<string>")
    history_fields = REPORT_SECTIONS[history]
    return arrays_zip(
        *(
            (
                report_field(history, name) if name in history_fields else empty_array
            ).alias(name)
            for name in all_fields
        )
    )


def field_values_array(section: str, field: str) -> Column:
    """Return a field's values as an array: one element per history record, or a single element for other sections."""
    return (
        extract_history_field(section, field)
        if section in HISTORY_SECTIONS
        else array(report_field(section, field))
    )


def explode_fields(
    reports_df: DataFrame, field_arrays: Mapping[str, Column]
) -> DataFrame:
    """Explode named arrays into one ``(report_id, field_name, record_no, value)`` row per non-null element."""
    structs = (
        struct(lit(name).alias("field_name"), values.alias("values"))
        for name, values in field_arrays.items()
    )
    return (
        reports_df.select("report_id", inline(array(*structs)))
        .select(
            "report_id", "field_name", posexplode("values").alias("record_no", "value")
        )
        .filter(col("value").isNotNull())
    )


def _parse_typed_fields(
    reports_df: DataFrame, parsers: Parsers, outcome_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return each non-null ``raw_text`` of the fields in ``parsers``, with ``outcome_fn`` applied to its parsed value."""
    values_df = explode_fields(
        reports_df,
        {field: field_values_array(section, field) for section, field in parsers},
    )
    cases = [
        when(
            col("field_name").isin(
                [
                    field
                    for (_, field), field_parser in parsers.items()
                    if field_parser is parser
                ]
            ),
            outcome_fn(parser(col("raw_text"))),
        )
        for parser in dict.fromkeys(parsers.values())
    ]
    return values_df.withColumnRenamed("value", "raw_text").withColumn(
        "outcome", coalesce(*cases)
    )


def parse_report_dates(reports_df: DataFrame) -> DataFrame:
    """Return every raw date string in the reports with its parsed timestamp, or null if parsing fails."""
    return _parse_typed_fields(reports_df, DATE_FIELDS, wall_clock).withColumnRenamed(
        "outcome", "parsed_at"
    )


def parse_report_balances(reports_df: DataFrame) -> DataFrame:
    """Return each credit agreement's raw balance string with its parsed amount, or null if parsing fails."""
    raw_balances = extract_history_field("creditagreementsummary", "currentbalanceamt")
    records_df = reports_df.select(
        "report_id", posexplode(raw_balances).alias("record_no", "raw_text")
    )
    return records_df.withColumn("balance", parse_currency(col("raw_text")))


def find_invalid_values(reports_df: DataFrame) -> DataFrame:
    """Return the non-null numeric and date values that fail to parse. Features treat these as missing."""
    return (
        _parse_typed_fields(reports_df, TYPED_FIELDS, isnull)
        .filter("outcome")
        .drop("outcome")
    )


def summarize_validation(reports_df: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Count the checked values, nulls, ``find_invalid_values`` results and affected reports for each typed field."""
    field_stats = []
    for section, field in TYPED_FIELDS:
        if section in HISTORY_SECTIONS:
            values = extract_history_field(section, field)
            checked_count = F.sum(size(values))
            null_count = F.sum(arrays.count_where(values, isnull))
        else:
            checked_count = count("*")
            null_count = count_if(report_field(section, field).isNull())
        field_stats.append(
            struct(
                lit(field).alias("field_name"),
                checked_count.alias("checked_count"),
                null_count.alias("null_count"),
            )
        )
    field_stats_df = reports_df.agg(array(*field_stats).alias("totals")).select(
        inline("totals")
    )
    invalid_counts_df = invalid_df.groupBy("field_name").agg(
        count("*").alias("invalid_count"),
        count_distinct("report_id").alias("invalid_reports"),
    )
    return field_stats_df.join(invalid_counts_df, "field_name", "left").fillna(0)
