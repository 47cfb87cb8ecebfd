"""Split a stored table into consecutive batches to backfill a table that is normally loaded incrementally."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

BACKFILL_BATCHES = 3


def split_into_ordered_batches(
    df: DataFrame, order: str, num_batches: int = BACKFILL_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into batches of similar size by ranges of the non-null column ``order``, each a filtered scan."""
    quantiles = [i / num_batches for i in range(num_batches)]
    bounds = df.select(
        percentile_approx(order, quantiles, 100).cast("array<string>")
    ).first()[0]
    if bounds is None:
        return []
    order_col = col(order)
    above_bounds = [
        order_col > lit(bound).cast(df.schema[order].dataType) for bound in bounds[1:]
    ]
    return [
        df.filter(gt_lower & ~gt_upper)
        for gt_lower, gt_upper in pairwise([lit(True), *above_bounds, lit(False)])
    ]
