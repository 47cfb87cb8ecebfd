"""Parse semi-structured bureau JSON files into reports with a fixed schema.

Each file body is parsed once, regardless of size, into one variant per report. Report sections are then cast
independently, so a section that does not match the schema becomes null without affecting the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType, VariantType

from riskframe.functions.columns import with_columns_evaluated_once
from riskframe.functions.text import is_blank
from riskframe.schemas import HISTORY_SECTIONS, REPORT_ROOT, SECTION_TYPES
from riskframe.sources.deliveries import (
    EMPTY_FILE,
    SCAN_COLUMNS,
    read_delivery,
    split_into_records,
)

INVALID_JSON = "cannot be parsed as one JSON document"
INVALID_TOP_LEVEL_TYPE = "neither an object nor an array of objects"
INVALID_LINE_TYPE = "line is not an object"

# Matches the names of JSON Lines files (one report per line), including compressed ones.
JSON_LINES_FILENAME_PATTERN = r"(?i)\.(jsonl|ndjson)(\.(gz|bz2|zst))?$"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENVELOPE_FIELDS = "application_id variant, data variant"
_SECTIONS_SCHEMA = StructType(
    [
        StructField(name, VariantType() if name in HISTORY_SECTIONS else data_type)
        for name, data_type in SECTION_TYPES.items()
    ]
).simpleString()

# JSON token patterns: strings, and numbers with a fraction, an exponent or too many digits for a bigint.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_EXPONENT_PATTERN = r"[eE][+-]?\d++"
_LOSSY_NUMBER_PATTERN = rf"-?(?:(?:0|[1-9]\d*+)(?:\.\d++(?:{_EXPONENT_PATTERN})?|{_EXPONENT_PATTERN})|[1-9]\d{{19,}}+)"


def _preserve_number_literals(body: Column) -> Column:
    """Quote numeric literals that the parser would reformat, such as 1.50 and 1e3. Few files contain any."""
    # Each match is anchored to the end of the previous one and skips whole strings, so their contents never change.
    next_number_pattern = rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+{_LOSSY_NUMBER_PATTERN}))*+:\s*+)({_LOSSY_NUMBER_PATTERN})'
    quoted = regexp_replace(body, next_number_pattern, '$1"$2"')
    return when(body.rlike(rf":\s*+{_LOSSY_NUMBER_PATTERN}"), quoted).otherwise(body)


def _parse_envelopes(df: DataFrame) -> DataFrame:
    """Add ``is_array`` and ``envelopes``, with one envelope per element of ``body``, or one if it is not an array.

    Non-object values produce a null envelope. ``envelopes`` is null unless the body is exactly one JSON value.
    Spark's parser ignores anything after the first value, so trailing content is detected by parsing
    ``[body, sentinel]`` and checking that the sentinel is the second element.
    """
    # Keep the last value for duplicate keys. This is only available as a session config, not a parser option.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_array = col("is_array")
    sentinel = xxhash64("body")
    prefix = when(is_array, "[").otherwise("[[")
    separator = when(is_array, ",[").otherwise("],[")
    wrapped = concat(
        prefix, _preserve_number_literals(col("body")), separator, sentinel, lit("]]")
    )
    parsed = with_columns_evaluated_once(
        df.withColumn("is_array", col("body").rlike(r"\A\s*+\[")),
        lists=from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS),
    )
    values = get("lists", 0)
    trailing_value = get(get("lists", 1), 0)
    is_single_document = (
        try_variant_get(trailing_value, "$", "bigint") == sentinel
    ) & (is_array | (size(values) == 1))
    envelopes = transform(
        values, lambda value: try_variant_get(value, "$", f"struct<{_ENVELOPE_FIELDS}>")
    )
    return with_columns_evaluated_once(
        parsed, envelopes=when(is_single_document, envelopes)
    )


def _parse_json_reports(files: DataFrame) -> DataFrame:
    """Parse JSON files into scan rows, leaving ``application_id`` and ``data`` as variants."""
    parse_error = when(is_blank(col("body")), EMPTY_FILE).otherwise(INVALID_JSON)
    reason = when(col("envelopes").isNull(), parse_error).when(
        exists("envelopes", isnull), INVALID_TOP_LEVEL_TYPE
    )
    is_valid = col("reason").isNull()
    return (
        with_columns_evaluated_once(_parse_envelopes(files), reason=reason)
        .withColumn("content", when(~is_valid, col("body")))
        .select(
            "*",
            posexplode_outer(when(is_valid, col("envelopes"))).alias(
                "record_no", "report"
            ),
        )
        .select(*SCAN_COLUMNS, "report.*")
    )


def _parse_jsonl_reports(lines: DataFrame) -> DataFrame:
    """Parse JSON Lines into scan rows. Blank lines are skipped and malformed lines are rejected individually."""
    is_blank_line = is_blank(col("line"))
    report = get("envelopes", 0)
    reason = when(col("envelopes").isNull(), INVALID_JSON).when(
        col("is_array") | report.isNull(), INVALID_LINE_TYPE
    )
    columns = {
        "record_no": col("line_no").cast("int"),
        "reason": reason,
        "content": when(reason.isNotNull(), col("body")),
        "report": when(reason.isNull(), report),
    }
    reports = _parse_envelopes(
        lines.filter(~is_blank_line).withColumnRenamed("line", "body")
    ).withColumns(columns)
    file_errors = lines.groupBy("file_id", "file_name").agg(
        when(bool_and(is_blank_line), EMPTY_FILE).alias("reason")
    )
    return reports.select(*SCAN_COLUMNS, "report.*").unionByName(
        file_errors.dropna(), allowMissingColumns=True
    )


def _normalize_history(value: Column, section: str) -> Column:
    """Cast a history section to an array of records. A single object is wrapped and ``{}`` becomes an empty array."""
    as_array = try_variant_get(value, "$", SECTION_TYPES[section].simpleString())
    as_struct = try_variant_get(
        value, "$", SECTION_TYPES[section].elementType.simpleString()
    )
    key_count = array_size(
        map_keys(try_variant_get(value, "$", "map<string, variant>"))
    )
    return coalesce(
        as_array, when(key_count > 0, array(as_struct)).when(key_count == 0, array())
    )


def _apply_report_schema(reports: DataFrame) -> DataFrame:
    is_integer = schema_of_variant("application_id") == "BIGINT"
    root = col("data")
    sections = [
        (
            _normalize_history(root[name], name)
            if name in HISTORY_SECTIONS
            else root[name]
        ).alias(name)
        for name in SECTION_TYPES
    ]
    return (
        reports.withColumn(
            "application_id",
            when(is_integer, try_variant_get("application_id", "$", "bigint")),
        )
        .withColumn(
            "data", try_variant_get("data", f"$.{REPORT_ROOT}", _SECTIONS_SCHEMA)
        )
        .withColumn(
            "data", struct(when(root.isNotNull(), struct(*sections)).alias(REPORT_ROOT))
        )
    )


def scan_report_bodies(files: DataFrame) -> DataFrame:
    """Parse a table or stream of JSON files into ``application_id`` and ``data``, one row per report."""
    return _apply_report_schema(_parse_json_reports(files))


def scan_reports(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Scan the JSON and JSON Lines files at ``path``, or a Parquet table of JSON file contents.

    A JSON document must be parsed by a single task, whereas a JSON Lines file can be split across tasks.
    """
    delivery = read_delivery(
        spark,
        path,
        by_line=col("_metadata.file_name").rlike(JSON_LINES_FILENAME_PATTERN),
    )
    reports = split_into_records(delivery.bodies, _parse_json_reports)
    if delivery.lines is not None:
        reports = reports.unionByName(_parse_jsonl_reports(delivery.lines))
    return _apply_report_schema(reports)
