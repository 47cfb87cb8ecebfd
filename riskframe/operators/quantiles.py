"""Exact quantiles without shuffling every distinct value.

A sketch with bounded rank error finds a narrow range that must contain each quantile. Every value
outside those ranges is then rounded up to the start of the next one. This preserves the sort order and
the quantiles, but reduces cardinality enough that map-side aggregation does nearly all the counting.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, greatest, percentile_approx, when

from riskframe.functions.columns import typed_literal

# The rank error of an approximate quantile is at most the number of values divided by this.
SKETCH_ACCURACY = 5_000
_QUANTILE_MARGIN = 5 / SKETCH_ACCURACY

# Below this row count, the extra scan costs more than the shuffle it saves.
SKETCH_FROM_ROWS = 2_000_000


def coarsen_values(
    unpivoted: DataFrame,
    row_count: int,
    probabilities: Sequence[float],
    subsets: Sequence[Column] = (),
) -> Column:
    """Return an expression that bins ``value``, keeping it exact near the quantiles at ``probabilities``.

    Quantiles are computed per ``column_name``, over all its rows and over each of ``subsets``.
    ``row_count`` is the size of the source table before unpivoting.
    """
    value = col("value")
    if row_count < SKETCH_FROM_ROWS:
        return value
    bounds = [
        min(max(probability + sign * _QUANTILE_MARGIN, 0.0), 1.0)
        for probability in probabilities
        for sign in (-1, 1)
    ]
    populations = [value, *(when(condition, value) for condition in subsets)]
    sketches = (
        percentile_approx(population, bounds, SKETCH_ACCURACY)
        for population in populations
    )
    ranges_by_column = {
        name: sorted(
            pair
            for edges in population_edges
            if edges
            for pair in zip(edges[::2], edges[1::2], strict=True)
        )
        for name, *population_edges in unpivoted.groupBy("column_name")
        .agg(*sketches)
        .collect()
    }

    column_ranges = typed_literal(
        ranges_by_column, "map<string, array<array<double>>>"
    )[col("column_name")]
    coarsened_value = when(value.isNull(), None)
    for index in range(len(probabilities) * len(populations)):
        low, high = (get(column_ranges, index)[endpoint] for endpoint in (0, 1))
        coarsened_value = coarsened_value.when(value <= high, greatest(value, low))
    return coarsened_value.otherwise(math.inf)
