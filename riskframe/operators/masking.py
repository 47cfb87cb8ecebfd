"""Replace the phone numbers in bureau reports with keyed tokens before the reports are shared.

A token is the HMAC-SHA256 (RFC 2104) of the number. Tokens are deterministic, so reports can still be
joined on them, but without the secret a number can be neither recovered nor confirmed by brute force.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, sha2, struct, transform, unhex, when

from riskframe.functions.columns import report_field
from riskframe.operators.bureau_features import MISSING_PHONE_PLACEHOLDER
from riskframe.operators.bureau_records import explode_fields, field_values_array
from riskframe.schemas import PHONE_FIELDS, REPORT_ROOT

# Placeholders for a missing number are not sensitive, so they are left unmasked.
UNMASKED_VALUES = (MISSING_PHONE_PLACEHOLDER, "")

_SHA256_BLOCK_BYTES = 64


def _build_hmac_keys(spark: SparkSession, secret: str) -> Column:
    """Return the inner and outer HMAC keys as a scalar subquery. Literals would leak into plans and event logs."""
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    padded_keys = {
        name: [bytes(byte ^ pad for byte in key)]
        for name, pad in (("inner", 0x36), ("outer", 0x5C))
    }
    return (
        spark.createDataFrame(pa.table(padded_keys))
        .select(struct("inner", "outer"))
        .scalar()
    )


def _mask_phone_number(number: Column) -> Column:
    inner_hash = unhex(sha2(concat("_keys.inner", number.cast("binary")), 256))
    return when(number.isin(*UNMASKED_VALUES), number).otherwise(
        sha2(concat("_keys.outer", inner_hash), 256)
    )


def _mask_record(record: Column) -> Column:
    masked = record
    for field in PHONE_FIELDS:
        masked = masked.withField(field, _mask_phone_number(record[field]))
    return masked


def mask_reports(reports: DataFrame, secret: str) -> DataFrame:
    """Mask every phone number in the reports, preserving the schema and array order."""
    if not secret:
        raise ValueError("Masking needs a secret.")
    personal_details = report_field("personaldetailssummary")
    masked_sections = (
        report_field()
        .withField(
            "telephonehistory",
            transform(report_field("telephonehistory"), _mask_record),
        )
        .withField(
            "personaldetailssummary",
            personal_details.withField(
                "cellularno", _mask_phone_number(personal_details["cellularno"])
            ),
        )
    )
    reports_with_keys = reports.withColumn(
        "_keys", _build_hmac_keys(reports.sparkSession, secret)
    )
    return reports_with_keys.withColumn(
        "data", col("data").withField(REPORT_ROOT, masked_sections)
    ).drop("_keys")


def extract_masked_numbers(masked_reports: DataFrame) -> DataFrame:
    """Return one row per phone value in the masked reports, for auditing before they are shared."""
    phone_arrays = {
        field: field_values_array("telephonehistory", field) for field in PHONE_FIELDS
    }
    phone_arrays["cellularno"] = field_values_array(
        "personaldetailssummary", "cellularno"
    )
    return explode_fields(masked_reports, phone_arrays).select(
        "report_id",
        "field_name",
        "record_no",
        (~col("value").isin(*UNMASKED_VALUES)).alias("is_masked"),
        col("value").alias("masked_value"),
    )
