"""Small test cases with hand-calculated expected results. All personal details and numbers are synthetic."""

import math
from datetime import datetime
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskframe.functions.numbers import parse_whole_number
from riskframe.functions.statistics import chi2_tail
from riskframe.functions.text import duration_months
from riskframe.jobs.bureau import validate_reports
from riskframe.ml import evaluation
from riskframe.ml.model import PROBABILITY_COLUMN, build_preprocessing_pipeline
from riskframe.ml.stages import SmartImputer, SmartImputerModel
from riskframe.operators import (
    bureau_features,
    imputation,
    labels,
    lenders,
    loan_features,
    profiling,
    screening,
    trips,
)
from riskframe.operators.bureau_records import flatten
from riskframe.operators.encoding import encode_ranks, fit_levels
from riskframe.operators.evidence import (
    compute_decile_cuts,
    compute_weights_of_evidence,
)
from riskframe.operators.vintages import compute_default_vintages
from riskframe.plans.imputation import missing_indicators
from riskframe.schemas import (
    BIKE_TRIPS,
    BUREAU_REPORTS,
    HISTORY_SECTIONS,
    LOAN_HISTORY,
    LOAN_OUTCOMES,
    REPORT_ROOT,
    REPORT_SECTIONS,
)
from riskframe.sources.tables import write_table
from tests.support import (
    assert_rows_equal,
    create_df,
    append_parquet_file,
    records,
    collect_tuples,
)

NOON = datetime(2024, 2, 1, 12)


def create_report_df(spark, **sections):
    """Create a DataFrame with one bureau report from section records given as tuples in field order."""
    data = {
        name: (
            [dict(zip(REPORT_SECTIONS[name], record)) for record in value]
            if name in HISTORY_SECTIONS
            else dict(zip(REPORT_SECTIONS[name], value))
        )
        for name, value in sections.items()
    }
    return create_df(
        spark,
        [{"report_id": 1, "application_id": 2, "data": {REPORT_ROOT: data}}],
        BUREAU_REPORTS,
    )


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = create_df(spark, zip(values), f"value {data_type}")
    return dict(
        collect_tuples(df.select("value", column_fn(col("value")).alias("result")))
    )


def test_bureau_features_for_full_report(spark):
    report_df = create_report_df(
        spark,
        accountrating="10110010",
        guarantorcount="2",
        telephonehistory=[
            ("21/01/2024", "01/01/2024", "XXX", "555"),
            ("01/01/2024", "31/01/2024", *["XXX"] * 3),
        ],
        employmenthistory=[
            ("PUBLIC SERVANTS", "A", "01/01/2023"),
            ("TRADER", None, "02/01/2024"),
        ],
        enquiryhistorytop=[
            ("30/01/2024 13:00:00", "Credit scoring of an application", "A"),
            ("01/01/2024 23:00:00", "Customer consent", "B"),
            ("03/01/2024 01:00:00", "Application review", "A"),
        ],
        deliquencyinformation=("3", "20230801", "B"),
        creditagreementsummary=[
            ("$1,000.00", "Open", "Performing", "12", "A"),
            ("500", "Closed", "Performing", None, "A"),
            (None, "WrittenOff", None, "6", "B"),
            ("0", "Open", "Lost", "30", "C"),
        ],
        personaldetailssummary=(
            "05/02/1984",
            "Female",
            "2",
            "1 Main St",
            None,
            "XXX",
            "N1",
            "A",
            None,
        ),
    )
    assert collect_tuples(bureau_features.feature_table(report_df, NOON, keep=())) == [
        (3, 1, 0.75, 2)
        + (11, 1, False, True, False, -20.0, 30.0)
        + ("TRADER", 2, 1, 30, True)
        + (3, 1, 1, 1, 1, 2, 14.0)
        + (3.0, datetime(2023, 8, 1), "B", 6, False)
        + (4, 2, 1, 500.0, 2, 2, 48.0, 3)
        + (40, "Female", 2, False, True, "N1", "A", None)
        + (0.5, 0.25, 0.5)
    ]


@pytest.mark.parametrize(
    "sections", [{}, dict.fromkeys(HISTORY_SECTIONS, ())], ids=["null", "empty"]
)
def test_bureau_features_for_null_or_empty_sections(spark, sections):
    assert collect_tuples(
        bureau_features.feature_table(
            create_report_df(spark, **sections), NOON, keep=()
        )
    ) == [
        (None, None, None, None)
        + (None, None, False, False, False, None, None)
        + (None, None, None, None, False)
        + (0, None, 0, 0, 0, 0, None)
        + (0.0, None, None, 0, False)
        + (0, 0, 0, 0.0, 0, 0, None, None)
        + (None, None, 0, False, False, None, None, None)
        + (None, None, None)
    ]


@pytest.mark.parametrize(("sort_dates", "mean_gap"), [(False, None), (True, 10.0)])
def test_invalid_date_drops_adjacent_intervals_unless_dates_are_sorted(
    spark, sort_dates, mean_gap
):
    report_df = create_report_df(
        spark, telephonehistory=[("11/01/2024",), ("bad",), ("01/01/2024",)]
    )
    feature_group = bureau_features.phone_update_frequency_features(sort_dates)
    assert collect_tuples(
        bureau_features.select_features(report_df, feature_group, keep=())
    ) == [(mean_gap, None)]


def test_flatten_names_columns_by_path(spark):
    schema = "id int, a struct<b struct<c int>, d array<int>>"
    nested_df = create_df(spark, [(1, {"b": {"c": 2}, "d": [3]}), (4, None)], schema)
    assert records(flatten(nested_df, ".")) == [
        {"id": 1, "a.b.c": 2, "a.d": [3]},
        {"id": 4, "a.b.c": None, "a.d": None},
    ]


def test_parses_durations_to_months(spark):
    expected = {
        "8 months": 8,
        " 4 years ": 48,
        "1 year 6 months": 1,
        "2.5 years": None,
        "3 Years": None,
        "18": None,
    }
    assert apply_to_values(spark, duration_months, expected) == expected


def test_parse_whole_number_preserves_precision(spark):
    expected = {
        "24.0": 24,
        "2.4e1": 24,
        "-0.0": 0,
        "33.5": None,
        "1e-999999999": None,
        "1e999999999": None,
    }
    expected |= {
        f"{2**63 - 1}.0": 2**63 - 1,
        f"{2**63}.0": None,
        f"{2**60}.5": None,
        f"{-(2**63)}": -(2**63),
    }
    assert apply_to_values(spark, parse_whole_number, expected) == expected


def test_chi2_tail_probabilities(spark):
    expected = {
        0.0: 1.0,
        3.841458820694124: pytest.approx(0.05, rel=1e-12),
        1_400.0: 0.0,
        1e12: 0.0,
        None: None,
    }
    assert apply_to_values(spark, chi2_tail, expected, "double") == expected


@pytest.mark.parametrize(
    ("cells", "chi2", "verdict"),
    [
        ((30, 20, 20, 30), 3.24, "not-necessary"),
        ((31, 19, 19, 31), 4.84, "must-impute"),
        ((0, 5, 50, 45), None, "not-necessary"),
        ((0, 6, 50, 44), None, "must-impute"),
    ],
)
def test_missingness_verdicts_at_thresholds(spark, cells, chi2, verdict):
    cell_rows = [(None, 0), (None, 1), (1.0, 0), (1.0, 1)]
    df = create_df(
        spark,
        [row for row, n in zip(cell_rows, cells) for _ in range(n)],
        "x double, defaulted int",
    )
    assert_rows_equal(
        imputation.run_missingness_test(df, ["x"]).select("chi2", "verdict"),
        [(chi2, verdict)],
    )


def test_median_interpolates_and_mode_breaks_ties_by_smallest_value(spark):
    df = create_df(
        spark,
        [(1, "b", 0), (2, "a", None), (3, "c", 0), (10, None, 0)],
        "n int, t string, defaulted int",
    )
    assert collect_tuples(profiling.medians(df, ["n"])) == [("n", 2.5, 3.0, None)]
    assert collect_tuples(profiling.modes(df, ["t"])) == [("t", "a", "b", "a")]


def test_saved_strategy_imputes_new_data_with_arbitrary_column_names(spark, tmp_path):
    schema = "`a.b_missing` bigint, `note x` string, default int"
    training_df = create_df(spark, [(None, None, 1), (1, "x", 0), (2, "x", 0)], schema)
    strategy = imputation.build_imputation_strategy(
        training_df, ["a.b_missing", "note x"], label="default"
    )
    fill_values = imputation.collect_fill_values(write_table(strategy, str(tmp_path)))
    new_df = imputation.add_missing_flags(
        create_df(spark, [(None, None, None)], schema), ["a.b_missing"]
    )
    assert records(imputation.fill_missing(new_df, fill_values)) == [
        {"a.b_missing": 1.5, "note x": "x", "default": None, "a.b_missing_missing": 1}
    ]


def test_preprocessing_derives_loan_features_without_imputation(spark):
    loan = {
        "months_loan_duration": 8,
        "amount": 2000.0,
        "savings_balance": 4.0,
        "employment_length": "3 years",
        "installment_plan": "none",
        "housing": "tenant",
        "foreign_worker": "yes",
        "job": "sr. clerk",
        "defaulted": 0,
    }
    history = create_df(spark, [loan] * 10, LOAN_HISTORY)
    actual = records(
        build_preprocessing_pipeline(fill=False, interactions=True)
        .fit(history)
        .transform(history)
    )[0]
    expected = {
        "checking_balance": None,
        "checking_balance_missing": 1,
        "has_telephone": 0,
        "employment_ordinal": "36",
        "residence_ordinal": "nan",
        "installment_plan_grouped": "None",
        "loan_per_month": 250.0,
        "loan_to_checking_ratio": pytest.approx(2e9),
        "loan_to_total_ratio": pytest.approx(499.999875, abs=1e-6),
        "job_sr. clerk_AND_foreign": 1,
        "job_housing_interaction": "sr. clerk_tenant",
        "credit_history_purpose_interaction": "nan_nan",
    }
    assert {name: actual[name] for name in expected} == expected


def test_preprocessing_skips_steps_with_missing_columns_but_requires_installment_plan(
    spark,
):
    schema = "amount double, months_loan_duration int, installment_plan string, defaulted int"
    df = create_df(spark, [(6.0, 3, "bank", 1)], schema)
    pipeline_model = build_preprocessing_pipeline().fit(df)
    assert pipeline_model.transform(df).columns == [
        *df.columns,
        "installment_plan_grouped",
        "loan_per_month",
    ]
    with pytest.raises(ValueError, match="plan column"):
        pipeline_model.transform(df.drop("installment_plan"))


def test_job_encoding_is_case_sensitive_and_preserves_existing_columns(spark):
    df = create_df(
        spark,
        [("cook", "yes", 7)],
        "job string, foreign_worker string, job_x_AND_foreign int",
    )
    levels = ["Cook", "cook", "x"]
    assert records(
        loan_features.add_job_interactions(df, levels).drop("job", "foreign_worker")
    ) == [
        {
            "job_x_AND_foreign": 7,
            "is_foreign_worker": 1,
            "job_Cook_AND_foreign": 0,
            "job_cook_AND_foreign_2": 1,
        }
    ]
    indicators = loan_features.add_job_indicators(
        create_df(spark, [("x",), (None,)], "job string"), levels
    )
    assert_rows_equal(indicators, [("x", 0, 0, 1), (None, 0, 0, 0)])


def test_job_column_names_avoid_collisions():
    names = loan_features.job_column_names(["A", "A_2", "a"], suffix="")
    assert names == {"A": "job_A", "A_2": "job_A_2", "a": "job_a_3"}


def test_existing_label_column_takes_precedence_over_outcomes(spark):
    applications = create_df(spark, [(1, 0)], "application_id bigint, defaulted int")
    outcomes = create_df(
        spark,
        [(1, 1, NOON)],
        "application_id bigint, defaulted int, reported_at timestamp_ntz",
    )
    assert collect_tuples(labels.attach_labels(applications, outcomes)) == [(1, 0)]


@pytest.mark.parametrize(
    ("misuse", "message"),
    [
        (lambda df: labels.attach_labels(df, df), "Neither"),
        (lambda df: imputation.fill_missing(df, [], "mean"), "Unknown fill mode"),
        (lambda df: imputation.fill_missing(df, [], "grouped"), "needs the label"),
        (lambda df: SmartImputer().fit(df), "label column"),
        (lambda df: SmartImputerModel().transform(df), "not been fitted"),
    ],
)
def test_invalid_usage_fails_fast(spark, misuse, message):
    with pytest.raises(ValueError, match=message):
        misuse(
            create_df(spark, [(1, "a"), (2, "b")], "application_id bigint, job string")
        )


@pytest.mark.parametrize(
    ("durations", "leaders"),
    [
        ([9, 9, 1, 1], [(1, 1, 3), (3, 3, 1)]),
        ([None, 2**63 - 1, -(2**63)], [(2, 1, 2), (3, 2, 1)]),
        ([5, 5, 5], [(1, 1, 1)]),
        ([None, None], [(1, 1, 1)]),
        ([], []),
    ],
)
def test_extreme_trips_match_top_ranked_trips(spark, durations, leaders):
    rows = [
        {"trip_id": trip_id, "start_time": NOON, "duration_minutes": minutes}
        for trip_id, minutes in enumerate(durations, 1)
    ]
    trips_df = create_df(spark, rows, BIKE_TRIPS)
    for result in (
        trips.find_extreme_trips(trips_df),
        trips.rank_trips(trips_df).filter("1 IN (rt_longest, rt_shortest)"),
    ):
        assert_rows_equal(
            result.select("trip_id", "rt_longest", "rt_shortest"), leaders
        )


def test_adds_indicators_only_for_informative_missingness(spark, tmp_path):
    complete_row = {
        field.name: "text" if field.dataType.typeName() == "string" else 1
        for field in LOAN_HISTORY
    }
    missing_patterns = {
        # Missing in one class only, and in more than 5% of the rows.
        "telephone": (None, {1, 3, 5}),
        "amount": (math.nan, {0, 2, 4, 6}),
        # Not flagged: missing in one class but too rarely; missing equally in both; an all-null string column.
        "age": (None, {1}),
        "housing": (None, set(range(20))),
        "job": (None, set(range(40))),
    }
    rows = [
        {**complete_row, "application_id": key, "defaulted": key % 2, "purpose": ""}
        for key in range(40)
    ]
    rows_with_missing = [
        row
        | {
            name: missing_value
            for name, (missing_value, keys) in missing_patterns.items()
            if key in keys
        }
        for key, row in enumerate(rows)
    ]
    for name, table_rows in (("gaps", rows_with_missing), ("complete", rows)):
        (tmp_path / name).mkdir()
        append_parquet_file(
            tmp_path / name / "loan_history.parquet", table_rows, LOAN_HISTORY
        )

    flagged_columns = ("telephone", "amount")
    expected = [
        (key, f"{name}_missing", int(key in missing_patterns[name][1]))
        for key in range(40)
        for name in flagged_columns
    ]
    assert_rows_equal(missing_indicators(spark, str(tmp_path / "gaps")), expected)
    assert_rows_equal(missing_indicators(spark, str(tmp_path / "complete")), [])


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_attach_labels_supports_arbitrary_label_column_name(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(labels, "BROADCAST_ROW_LIMIT", broadcast_limit)
    rows = [(1, 1, datetime(2024, 1, 1)), (1, 0, NOON), (2, 7, NOON)]
    outcomes = create_df(
        spark, rows, "application_id bigint, `went.bad` int, reported_at timestamp_ntz"
    )
    labelled_df = labels.attach_labels(
        create_df(spark, [(1,), (2,)], "application_id bigint"),
        outcomes,
        label="went.bad",
    )
    assert labelled_df.columns == ["application_id", "went.bad"]
    assert_rows_equal(labelled_df, [(1, 0), (2, None)])


def test_lender_metrics(spark):
    def build_report(report_id, application_id, delinquency_lender, *accounts):
        report_df = create_report_df(
            spark,
            deliquencyinformation=(None, None, delinquency_lender),
            creditagreementsummary=accounts,
        )
        return report_df.withColumns(
            {"report_id": lit(report_id), "application_id": lit(application_id)}
        )

    reports = reduce(
        DataFrame.union,
        [
            build_report(1, 1, "B", ("999", "Open", "Lost", None, "B")),
            build_report(
                2,
                1,
                "A",
                ("$1,000.50", "Open", "Performing", None, "A"),
                ("-", "open", None, None, "A"),
            ),
            build_report(
                3,
                2,
                "A",
                ("20", "Closed", "Lost", None, "A"),
                (None, "Open", "Performing", None, None),
            ),
            build_report(4, 3, None),
        ],
    )
    assert_rows_equal(
        lenders.compute_lender_exposure(reports),
        [("A", 2, 3, 1, 2 / 3, 1020.5), (None, 1, 1, 1, 0.0, 0.0)],
    )
    history = create_df(
        spark, [(1, 1), (2, 0), (3, 0), (4, 1)], "application_id bigint, defaulted int"
    )
    assert_rows_equal(
        lenders.compute_lender_default_rates(history, reports),
        [("A", 2, 1, 0.5, 1.5), (None, 1, 0, 0.0, 0.0)],
    )
    assert_rows_equal(
        lenders.find_frequent_levels(reports, min_share=0.26),
        [("subscribername", "A", 3, 4)],
    )


@pytest.mark.parametrize(
    ("period", "is_recent"), [("20230227", False), ("20230228", True)]
)
def test_six_month_delinquency_lookback_clamps_to_month_end(spark, period, is_recent):
    report_df = create_report_df(spark, deliquencyinformation=("1", period, "A"))
    report_df = report_df.withColumn(
        "pulled_at", lit("2023-08-31").cast("timestamp_ntz")
    )
    feature_group = bureau_features.time_dependent_features(col("pulled_at"))
    (features,) = records(
        bureau_features.select_features(report_df, feature_group, ["pulled_at"])
    )
    assert (features["Is_Recently_Delinquent"], features["Account_Age"]) == (
        is_recent,
        6,
    )


def test_station_summary_breaks_ties_by_weekday_name_month_and_start_time(spark):
    monday = datetime(2024, 1, 1)
    friday = datetime(2024, 1, 5)
    next_month = datetime(2024, 2, 6)
    trip_data = [
        (1, friday, 30),
        (2, monday, 30),
        (3, next_month, 5),
        (4, next_month, None),
    ]
    rows = [
        (trip_id, start_time, minutes, 7, "8", "Dock", "bike", NOON)
        for trip_id, start_time, minutes in trip_data
    ]
    assert_rows_equal(
        trips.summarize_stations(create_df(spark, rows, BIKE_TRIPS)),
        [(7, 4, "Friday", 30.0, "2024-01", 2, 2, 3)],
    )


def test_auc_counts_ties_as_half(spark):
    df = create_df(
        spark,
        [(1, 0), (2, 0), (2, 1), (3, 0), (4, 1), (None, 1)],
        "age bigint, defaulted int",
    )
    assert_rows_equal(
        screening.compute_ranking_metrics(df, ["age"]), [("age", 2, 3, 4.5 / 6, 0.5)]
    )


def test_unseen_duration_gets_rank_of_next_lower_level(spark):
    levels = fit_levels(
        create_df(spark, [(24,), (3,), (120,), (3,), (None,)], "months bigint"),
        ["months"],
    )
    expected = {1: 0, 3: 0, 24: 1, 119: 1, 500: 2, None: 3}
    assert_rows_equal(
        encode_ranks(
            create_df(spark, zip(expected), "months bigint"), levels, {"months": "rank"}
        ),
        expected.items(),
    )


def test_approval_cutoff_is_inclusive(spark):
    rows = [
        (0, 0.07, 10.0),
        (1, 0.0701, 20.0),
        (1, 0.58, math.nan),
        (0, 1.0, None),
        (None, 0.0, 99.0),
    ]
    cutoffs_df = evaluation.evaluate_cutoffs(
        create_df(
            spark, rows, f"defaulted int, {PROBABILITY_COLUMN} double, amount double"
        )
    )
    assert cutoffs_df.count() == 101
    assert_rows_equal(
        cutoffs_df.filter("cutoff_percent IN (6, 7, 57, 58, 100)"),
        [
            (6, 4, 2, 0, 0, 0.0, None, 0.0, 0.0),
            (7, 4, 2, 1, 0, 0.25, 0.0, 10.0, 0.0),
            (57, 4, 2, 2, 1, 0.5, 0.5, 30.0, 20.0),
            (58, 4, 2, 3, 2, 0.75, 2 / 3, 30.0, 20.0),
            (100, 4, 2, 4, 2, 1.0, 0.5, 30.0, 20.0),
        ],
    )


def test_weights_of_evidence_for_two_bins(spark):
    loans = [(20, 1), (20, 1), (20, 0), (60, 0), (60, 0)]
    df = create_df(
        spark, [{"age": age, "defaulted": label} for age, label in loans], LOAN_HISTORY
    )
    # With additive smoothing of 0.5, the age-20 bin has 2.5 of 3 defaults and 1.5 of 4 repayments.
    young_woe = math.log((1.5 / 4) / (2.5 / 3))
    old_woe = math.log((2.5 / 4) / (0.5 / 3))
    information_value = (2.5 / 3 - 1.5 / 4) * (old_woe - young_woe)
    bins = compute_weights_of_evidence(df, compute_decile_cuts(df)).filter(
        "column_name = 'age'"
    )
    assert_rows_equal(
        bins,
        [
            ("age", "0", 20.0, 20.0, 2, 1, young_woe, information_value),
            ("age", "1", 60.0, 60.0, 0, 2, old_woe, information_value),
        ],
    )


def test_vintages_count_default_in_first_reported_month_unless_retracted(spark):
    def date_in_month(month):
        return datetime(2023, month, 28)

    applications = [
        (1, date_in_month(2)),
        (1, date_in_month(2)),
        (2, date_in_month(2)),
        (3, date_in_month(2)),
        (4, date_in_month(4)),
    ]
    outcomes = [
        (1, 1, 3),
        (1, 1, 4),
        (2, 1, 3),
        (2, 0, 4),
        (4, 1, 1),
        (3, None, 5),
        (99, 1, 12),
    ]
    vintages = compute_default_vintages(
        create_df(
            spark, applications, "application_id bigint, submitted_at timestamp_ntz"
        ),
        create_df(
            spark,
            [(*outcome, date_in_month(month)) for *outcome, month in outcomes],
            LOAN_OUTCOMES,
        ),
    )
    february_vintage = [
        ("2023-02", age, 3, int(age == 1), min(age, 1), min(age, 1) / 3)
        for age in range(4)
    ]
    assert_rows_equal(
        vintages,
        [*february_vintage, ("2023-04", 0, 1, 1, 1, 1.0), ("2023-04", 1, 1, 0, 1, 1.0)],
    )


def test_validate_reports_quarantines_each_unparseable_value(spark, tmp_path):
    accounts = [("$5", None, None, "12"), ("n/a", None, None, None)]
    invalid_report_df = create_report_df(
        spark,
        deliquencyinformation=("2", "20230231", "A"),
        creditagreementsummary=accounts,
    )
    write_table(invalid_report_df, str(tmp_path / "reports"))
    validate_reports(spark, str(tmp_path / "reports"), str(tmp_path / "quarantine"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "report_id", "field_name", "raw_text"
    )
    assert_rows_equal(
        quarantined_df, [(1, "periodnum", "20230231"), (1, "currentbalanceamt", "n/a")]
    )
