"""Tests that computing risk bands does not recompute scores."""

from pyspark.sql.functions import col, udf

from riskframe.ml.evaluation import compute_risk_bands
from riskframe.ml.model import PROBABILITY_COLUMN
from riskframe.schemas import LABEL
from tests.support import assert_rows_equal


def test_each_application_is_scored_once(spark):
    udf_call_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def probability_udf(application_id):
        udf_call_count.add(1)
        return application_id / 100

    scored_df = spark.range(100, numPartitions=2).select(
        "id", col("id") % 2, probability_udf("id")
    )
    bands_df = compute_risk_bands(
        scored_df.toDF("application_id", LABEL, PROBABILITY_COLUMN)
    )
    expected = [(decile, 10, 5, (10 - decile) / 10) for decile in range(1, 11)]
    assert_rows_equal(
        bands_df.select(
            "decile", "application_count", "default_count", "min_probability"
        ),
        expected,
    )
    assert udf_call_count.value == 100
