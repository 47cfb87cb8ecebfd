"""Statistical functions over count and probability columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, log, reflect, sqrt, try_divide, when

MIN_P_VALUE = 1e-300
PROBABILITY_CLIP = 1e-15


def yates_chi2(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute Pearson's chi-squared statistic with Yates' correction for the contingency table [[a, b], [c, d]].

    MLlib's test has no continuity correction and would report borderline tables as significant.
    """
    a, b, c, d = (cell.cast("double") for cell in (a, b, c, d))
    n = a + b + c + d
    corrected_diff = greatest(F.abs(a * d - b * c) - n / 2, lit(0.0))
    return try_divide(
        n * F.pow(corrected_diff, 2), (a + b) * (c + d) * (a + c) * (b + d)
    )


def chi2_tail(statistic: Column) -> Column:
    """Return the upper-tail chi-squared p-value for one degree of freedom, or 0 if it is below ``MIN_P_VALUE``."""
    # Spark SQL has no error function, but the Commons Math library that ships with Spark does.
    erfc = reflect(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), sqrt(statistic / 2)
    )
    p_value = erfc.cast("double")
    return (
        when(statistic.isNull(), None)
        .when(p_value < MIN_P_VALUE, 0.0)
        .otherwise(p_value)
    )


def total_log_loss(
    repaid_count: Column, default_count: Column, probability: Column
) -> Column:
    """Sum the log loss (natural log) of rows sharing one predicted probability, clipped away from 0 and 1."""
    clipped = (
        when(probability < PROBABILITY_CLIP, PROBABILITY_CLIP)
        .when(probability > 1 - PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)
        .otherwise(probability)
    )
    return -repaid_count * log(1 - clipped) - default_count * log(clipped)
