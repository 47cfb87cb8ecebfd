"""Tests that check approximate queries, and those with no SQL equivalent, against pure Python references."""

import hmac
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.jobs.bureau import MASKING_SECRET_SETTING
from riskframe.operators.bureau_features import feature_table
from riskframe.operators.level_merging import RateGroup, merge_adjacent_groups
from riskframe.operators.links import link_applications
from riskframe.operators.masking import mask_reports
from riskframe.plans import bureau, bureau_sql, imputation, loans, trips, trips_sql
from riskframe.schemas import (
    CATEGORICAL_FEATURES,
    LOAN_FEATURES,
    NUMERIC_FEATURES,
    PHONE_FIELDS,
    REPORT_ROOT,
)
from riskframe.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    physical_plan,
    run_sql,
    read_table_rows,
    collect_tuples,
)

# Dummy secret, for tests only.
SECRET = "not-a-real-secret"


def is_missing(value: object) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value))


def is_approx_quantile(values: list, value: object, quantile: float) -> bool:
    """Return whether ``value`` occurs in ``values`` at ``quantile``, within a rank error of 0.1% plus one row."""
    sorted_values, n = sorted(values), len(values)
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    return min_rank <= max_rank and min_rank - (
        0.001 * n + 1
    ) <= quantile * n <= max_rank + (0.001 * n + 1)


def find_phone_values(report: dict) -> list[tuple[dict, str, int]]:
    """Return (record, field, position) for each non-null phone value in a report."""
    sections = (report["data"] or {}).get(REPORT_ROOT) or {}
    history = enumerate(sections.get("telephonehistory") or ())
    candidates = [
        (record, field, position)
        for position, record in history
        for field in PHONE_FIELDS
    ]
    candidates.append((sections.get("personaldetailssummary"), "cellularno", 0))
    return [
        (record, field, position)
        for record, field, position in candidates
        if record and record[field] is not None
    ]


@pytest.mark.parametrize(
    ("query", "row_count", "figures"),
    [
        (imputation.missingness_chi2, 0, ()),
        (imputation.approx_fill_medians, 24, (0, None)),
        (imputation.approx_level_counts, 21, (0, 0)),
        (trips.approx_duration_quantiles, 0, ()),
        (loans.merge_similar_levels, 0, ()),
        (bureau.approx_lender_reach, 0, ()),
        (bureau.linked_applications, 0, ()),
        (bureau.mask_phone_numbers, 0, ()),
    ],
)
def test_empty_tables(spark, empty_dir, query, row_count, figures):
    assert [row[-2:] for row in collect_tuples(query(spark, empty_dir))] == [
        figures
    ] * row_count


def test_missingness_chi2(spark, data_dir):
    history = read_table_rows(data_dir, "loan_history")
    expected = []
    for name in LOAN_FEATURES:
        contingency = Counter(
            (is_missing(row[name]), row["defaulted"]) for row in history
        )
        a, b, c, d = (
            contingency[True, 0],
            contingency[True, 1],
            contingency[False, 0],
            contingency[False, 1],
        )
        missing_rate = sum(is_missing(row[name]) for row in history) / len(history)
        chi2, p_value = None, float(missing_rate <= 0.05)
        if min(a, b, c, d) > 0:
            expected_counts = [
                row_total * col_total / (a + b + c + d)
                for row_total in (a + b, c + d)
                for col_total in (a + c, b + d)
            ]
            chi2 = sum(
                max(abs(obs - exp) - 0.5, 0) ** 2 / exp
                for obs, exp in zip((a, b, c, d), expected_counts)
            )
            p_value = math.erfc(math.sqrt(chi2 / 2))
        if missing_rate:
            recommendation = "must-impute" if p_value < 0.05 else "not-necessary"
            expected.append(
                (name, missing_rate, chi2 is not None, chi2, p_value, recommendation)
            )
    assert_rows_equal(imputation.missingness_chi2(spark, data_dir), expected)


def test_approximate_medians(spark, data_dir):
    history = read_table_rows(data_dir, "loan_history")
    result = collect_tuples(imputation.approx_fill_medians(spark, data_dir))
    assert len({row[:2] for row in result}) == len(result) == 3 * len(NUMERIC_FEATURES)
    for name, population, count, median in result:
        population_rows = (
            row for row in history if population in ("all", f"class_{row['defaulted']}")
        )
        values = [row[name] for row in population_rows if not is_missing(row[name])]
        assert count == len(values)
        assert is_approx_quantile(values, median, 0.5) if values else median is None


def test_approximate_level_counts(spark, data_dir):
    history = read_table_rows(data_dir, "loan_history")
    result = collect_tuples(imputation.approx_level_counts(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(LOAN_FEATURES)
    for name, count, distinct_count in result:
        values = [row[name] for row in history if not is_missing(row[name])]
        assert count == len(values)
        assert distinct_count == pytest.approx(len(set(values)), rel=0.02)


def test_approximate_duration_quantiles(spark, data_dir):
    sql = f"""SELECT dayname(start_time), list(duration_minutes) FROM ({trips_sql.VALID_TRIPS_SQL})
                    WHERE duration_minutes IS NOT NULL GROUP BY 1"""
    durations = dict(run_sql(data_dir, sql).fetchall())
    result = collect_tuples(trips.approx_duration_quantiles(spark, data_dir))
    assert {day: count for day, count, *_ in result} == {
        day: len(values) for day, values in durations.items()
    }
    for day, _, *quantiles in result:
        assert all(
            is_approx_quantile(durations[day], value, q)
            for value, q in zip(quantiles, (0.5, 0.9, 0.99))
        )


def test_approximate_lender_reach(spark, data_dir):
    sql = f"""
        SELECT subscribername, unnest([year(parsed_at)::VARCHAR, 'all']), application_id
        FROM ({bureau_sql.HISTORY_UNNEST_SQL}) JOIN ({bureau_sql.PARSE_DATES_SQL}) USING (report_id, record_no)
        WHERE history = 'enquiryhistorytop' AND field_name = 'daterequested'
          AND subscribername IS NOT NULL AND application_id IS NOT NULL AND parsed_at IS NOT NULL
    """
    enquiries = defaultdict(list)
    for lender, year, application_id in run_sql(data_dir, sql).fetchall():
        enquiries[lender, year].append(application_id)
    result = collect_tuples(bureau.approx_lender_reach(spark, data_dir))
    assert len(result) == len(enquiries)
    for lender, year, enquiry_count, application_count in result:
        assert enquiry_count == len(enquiries[lender, year])
        assert application_count == pytest.approx(
            len(set(enquiries[lender, year])), rel=0.02
        )


def merge_greedily(
    levels: list[tuple[object, int, int]],
) -> list[tuple[list, int, int]]:
    """Merge (level, rows, defaults) tuples pairwise into (levels, rows, defaults), closest default rates first."""
    sorted_levels = sorted(
        levels, key=lambda level: (Fraction(level[2], level[1]), level[0])
    )
    groups = [
        ([name], row_count, default_count)
        for name, row_count, default_count in sorted_levels
    ]
    while len(groups) > 1:
        rates = [
            Fraction(default_count, row_count) for _, row_count, default_count in groups
        ]
        min_gap, i = min(
            (upper - lower, index)
            for index, (lower, upper) in enumerate(zip(rates, rates[1:]))
        )
        if min_gap >= Fraction(1, 50):
            break
        groups[i : i + 2] = [
            tuple(left + right for left, right in zip(groups[i], groups[i + 1]))
        ]
    return groups


def test_similar_levels_are_merged(spark, data_dir):
    history = [
        row
        for row in read_table_rows(data_dir, "loan_history")
        if row["defaulted"] in (0, 1)
    ]
    expected = []
    for name in CATEGORICAL_FEATURES:
        level_counts = Counter(row[name] for row in history if row[name] is not None)
        default_counts = Counter(row[name] for row in history if row["defaulted"])
        groups = merge_greedily(
            [
                (level, count, default_counts[level])
                for level, count in level_counts.items()
            ]
        )
        for group_id, (levels, row_count, default_count) in enumerate(groups):
            expected += [
                (name, level, group_id, row_count, default_count / row_count)
                for level in levels
            ]
    assert_rows_equal(loans.merge_similar_levels(spark, data_dir), expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 120), st.integers(1, 4), min_size=1, max_size=80),
    st.integers(1, 60),
)
def test_banded_merge_matches_greedy_merge(weights, band_width):
    levels = [
        (step / 400, 400 * weight, step * weight) for step, weight in weights.items()
    ]
    bands = defaultdict(list)
    for rate, row_count, default_count in levels:
        bands[rate * 400 // band_width].append(
            RateGroup("column", row_count, default_count, rate, rate)
        )
    partial_groups = [
        group
        for band in bands.values()
        for group in merge_adjacent_groups(band, Fraction(1, 50), False)
    ]
    expected = [
        RateGroup("column", row_count, default_count, rates[0], rates[-1])
        for rates, row_count, default_count in merge_greedily(levels)
    ]
    assert merge_adjacent_groups(partial_groups, Fraction(1, 50), True) == expected


def brute_force_linked_groups(data_dir: str) -> list[tuple[int, int, int]]:
    neighbours = defaultdict(set)
    for report in read_table_rows(data_dir, "bureau_reports"):
        if (application_id := report["application_id"]) is not None:
            phone_numbers = {
                record[field]
                for record, field, _ in find_phone_values(report)
                if re.search("[0-9]", record[field])
            }
            neighbours[application_id] |= phone_numbers
            for number in phone_numbers:
                neighbours[number].add(application_id)
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        unvisited -= component
        application_ids = [node for node in component if isinstance(node, int)]
        rows += [
            (application_id, min(application_ids), len(application_ids))
            for application_id in application_ids
        ]
    return rows


def test_linked_applications(spark, data_dir):
    assert_rows_equal(
        bureau.linked_applications(spark, data_dir), brute_force_linked_groups(data_dir)
    )


def test_linked_applications_when_graph_exceeds_single_task_limit(spark, awkward_dir):
    reports_df = read_table(spark, awkward_dir, "bureau_reports")
    assert_rows_equal(
        link_applications(reports_df, single_task_limit=0),
        brute_force_linked_groups(awkward_dir),
    )


def tokenize_number(number: str, secret: str) -> str:
    return (
        number
        if number in ("XXX", "")
        else hmac.new(secret.encode(), number.encode(), "sha256").hexdigest()
    )


def test_masked_phone_numbers_are_hmac_digests(spark, data_dir, setting):
    setting(MASKING_SECRET_SETTING, SECRET)
    expected = [
        (
            report["report_id"],
            field,
            position,
            record[field] not in ("XXX", ""),
            tokenize_number(record[field], SECRET),
        )
        for report in read_table_rows(data_dir, "bureau_reports")
        for record, field, position in find_phone_values(report)
    ]
    assert_rows_equal(bureau.mask_phone_numbers(spark, data_dir), expected)


@pytest.mark.parametrize("secret", [SECRET, SECRET * 9])
def test_masking_only_changes_phone_numbers(spark, awkward_dir, secret):
    expected = read_table_rows(awkward_dir, "bureau_reports")
    for report in expected:
        for record, field, _ in find_phone_values(report):
            record[field] = tokenize_number(record[field], secret)
    reports_df = read_table(spark, awkward_dir, "bureau_reports")
    masked_df = mask_reports(reports_df, secret)
    assert masked_df.dtypes == reports_df.dtypes
    assert_rows_equal(masked_df, (tuple(report.values()) for report in expected))


def test_masking_preserves_features_and_does_not_leak_secret_in_plan(
    spark, awkward_dir
):
    reports_df = read_table(spark, awkward_dir, "bureau_reports")
    masked_df = mask_reports(reports_df, SECRET)
    assert_rows_equal(
        feature_table(masked_df, bureau.AS_OF),
        collect_tuples(feature_table(reports_df, bureau.AS_OF)),
    )

    masked_df.collect()
    plans = (
        physical_plan(masked_df) + masked_df._jdf.queryExecution().toString()
    ).lower()
    padded_keys = [
        bytes(byte ^ pad for byte in SECRET.encode()).hex() for pad in (0, 0x36, 0x5C)
    ]
    assert not any(key_variant in plans for key_variant in (SECRET, *padded_keys))
