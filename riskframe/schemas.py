"""Schemas for the loan, bureau and trip inputs."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(fields: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def string_struct(names: Iterable[str]) -> StructType:
    """Build a struct type with a string field for each name."""
    return _struct(dict.fromkeys(names, StringType()))


LABEL = "defaulted"

# Loan application fields, in the order that branches send them.
LOAN_FEATURE_TYPES = {
    "checking_balance": DoubleType(),
    "months_loan_duration": LongType(),
    "credit_history": StringType(),
    "purpose": StringType(),
    "amount": DoubleType(),
    "savings_balance": DoubleType(),
    "employment_length": StringType(),
    "installment_rate": LongType(),
    "personal_status": StringType(),
    "other_debtors": StringType(),
    "residence_history": StringType(),
    "property": StringType(),
    "age": LongType(),
    "installment_plan": StringType(),
    "housing": StringType(),
    "existing_credits": LongType(),
    "dependents": LongType(),
    "telephone": StringType(),
    "foreign_worker": StringType(),
    "job": StringType(),
    "gender": StringType(),
}
LOAN_FEATURES = tuple(LOAN_FEATURE_TYPES)
TEXT_FEATURES = tuple(
    name for name in LOAN_FEATURES if LOAN_FEATURE_TYPES[name] == StringType()
)
NUMERIC_FEATURES = tuple(name for name in LOAN_FEATURES if name not in TEXT_FEATURES)
FREE_TEXT_FEATURES = ("employment_length", "residence_history", "telephone")
CATEGORICAL_FEATURES = tuple(
    name for name in TEXT_FEATURES if name not in FREE_TEXT_FEATURES
)

# Bureau report sections and fields. Spelling matches the source data.
ACCOUNT_KINDS = ("other", "retail", "creditcard", "personalloan")
GOOD_COUNTERS = tuple(f"noof{kind}accountsgood" for kind in ACCOUNT_KINDS)
BAD_COUNTERS = tuple(f"noof{kind}accountsbad" for kind in ACCOUNT_KINDS)
PHONE_FIELDS = ("hometelephonenumber", "mobiletelephonenumber", "worktelephonenumber")
REPORT_ROOT = "consumerfullcredit"
REPORT_SECTIONS = {
    "accountrating": GOOD_COUNTERS + BAD_COUNTERS,
    "guarantorcount": ("guarantorssecured",),
    "telephonehistory": ("homenoupdatedondate", "mobilenoupdatedondate", *PHONE_FIELDS),
    "employmenthistory": ("occupation", "employerdetail", "updateondate"),
    "enquiryhistorytop": ("daterequested", "enquiryreason", "subscribername"),
    "deliquencyinformation": ("monthsinarrears", "periodnum", "subscribername"),
    "creditagreementsummary": (
        "currentbalanceamt",
        "accountstatus",
        "performancestatus",
        "loanduration",
        "subscribername",
    ),
    "personaldetailssummary": (
        "birthdate",
        "gender",
        "dependants",
        "residentialaddress1",
        "residentialaddress2",
        "cellularno",
        "nationality",
        "employerdetail",
        "propertyownedtype",
    ),
}
# These sections are arrays of records. The others hold a single record.
HISTORY_SECTIONS = (
    "telephonehistory",
    "employmenthistory",
    "enquiryhistorytop",
    "creditagreementsummary",
)

SECTION_TYPES = {
    section: (
        ArrayType(string_struct(fields))
        if section in HISTORY_SECTIONS
        else string_struct(fields)
    )
    for section, fields in REPORT_SECTIONS.items()
}
BUREAU_REPORTS = _struct(
    {
        "report_id": LongType(),
        "application_id": LongType(),
        "pulled_at": TimestampNTZType(),
        "data": _struct({REPORT_ROOT: _struct(SECTION_TYPES)}),
    }
)
LOAN_HISTORY = _struct(
    {"application_id": LongType(), **LOAN_FEATURE_TYPES, LABEL: IntegerType()}
)
LOAN_APPLICATIONS = _struct(
    {
        "application_id": LongType(),
        **LOAN_FEATURE_TYPES,
        "submitted_at": TimestampNTZType(),
    }
)
LOAN_OUTCOMES = _struct(
    {
        "application_id": LongType(),
        LABEL: IntegerType(),
        "reported_at": TimestampNTZType(),
    }
)
DELIVERED_FILES = _struct(
    {"file_id": LongType(), "file_name": StringType(), "body": StringType()}
)
BIKE_TRIPS = _struct(
    {
        "trip_id": LongType(),
        "start_time": TimestampNTZType(),
        "duration_minutes": LongType(),
        "start_station_id": LongType(),
        "end_station_id": StringType(),
        "end_station_name": StringType(),
        "bike_code": StringType(),
        "loaded_at": TimestampNTZType(),
    }
)
