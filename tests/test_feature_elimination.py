"""Test the preprocessing shared across model refits during feature elimination."""

import math

from pyspark.ml.functions import vector_to_array
from riskframe.ml.encoder import (
    FEATURE_VECTOR_COLUMN,
    MISSING_NUMBER_SENTINEL,
    NUMBER_BOUND,
    TreeEncoder,
)
from tests.support import create_df, collect_tuples


def test_encoder_clips_numbers_and_maps_missing_values_to_sentinel(spark):
    values = [None, math.nan, -math.inf, -1e295, -2.5, 0.0, NUMBER_BOUND, math.inf]
    df = create_df(spark, zip(values), "amount double")
    encoded_rows = collect_tuples(
        TreeEncoder()
        .fit(df)
        .transform(df)
        .select(vector_to_array(FEATURE_VECTOR_COLUMN)[0])
    )
    assert [value for (value,) in encoded_rows] == [
        *[MISSING_NUMBER_SENTINEL] * 2,
        *[-NUMBER_BOUND] * 2,
        -2.5,
        0.0,
        *[NUMBER_BOUND] * 2,
    ]
