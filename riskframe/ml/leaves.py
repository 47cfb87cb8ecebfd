"""Vectorised batch inference for fitted trees.

MLlib traverses every tree node by node for each row. Here, each feature has a lookup table that maps its values to a
bitmask of reachable leaves, one bit per leaf. A row needs one lookup per feature across all trees, and intersecting
the masks yields one leaf per tree.
"""

import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_WORD_BITS = 32
# Small enough for a batch's bitmasks to fit in the CPU cache.
_ROWS_PER_BATCH = 512

_NODE_PATTERN = re.compile(
    r"If \(feature (\d+) (?:<= (\S+)|in \{(\S*)\})\)|Predict: (\S+)"
)


class _Split(NamedTuple):
    """A tree split. Values at or below ``threshold``, or in ``codes`` if categorical, go to the ``left`` leaves."""

    threshold: float | None
    codes: list[float]
    left: slice
    right: slice


def _parse_trees(
    model: GBTClassificationModel,
) -> tuple[dict[int, list[_Split]], list[float]]:
    """Return the splits by feature and the weighted leaf values, padding each tree to a multiple of ``_WORD_BITS``."""
    # PySpark exposes tree nodes only through the debug string, which lists them in pre-order.
    node_matches = _NODE_PATTERN.findall(model.toDebugString)
    if len(node_matches) != model.totalNumNodes:
        raise ValueError("The nodes of the trees could not be read.")
    nodes = iter(node_matches)
    splits = defaultdict(list)
    leaf_values = []

    def parse_subtree(weight: float) -> slice:
        first_leaf = len(leaf_values)
        feature, threshold, codes, prediction = next(nodes)
        if prediction:
            leaf_values.append(weight * float(prediction))
        else:
            condition = (
                (float(threshold), [])
                if threshold
                else (None, [float(code) for code in codes.split(",")])
            )
            child_slices = parse_subtree(weight), parse_subtree(weight)
            splits[int(feature)].append(_Split(*condition, *child_slices))
        return slice(first_leaf, len(leaf_values))

    for weight in model.treeWeights:
        parse_subtree(weight)
        leaf_values.extend([0.0] * (-len(leaf_values) % _WORD_BITS))
    return splits, leaf_values


def _compute_reachable_leaves(
    splits: list[_Split], leaf_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the upper bounds of the bins defined by one feature's splits, and each bin's reachable-leaf bitmask."""
    if splits[0].threshold is None:
        upper_bounds = np.append(
            np.arange(max(max(split.codes) for split in splits) + 1), np.inf
        )
    else:
        upper_bounds = np.append(
            np.unique([split.threshold for split in splits]), np.inf
        )
    is_reachable = np.ones((len(upper_bounds), leaf_count), dtype=bool)
    for split in splits:
        goes_left = (
            np.isin(upper_bounds, split.codes)
            if split.threshold is None
            else upper_bounds <= split.threshold
        )
        is_reachable[~goes_left, split.left] = False
        is_reachable[goes_left, split.right] = False
    return upper_bounds, np.packbits(is_reachable, axis=1, bitorder="little").view(
        "<u4"
    )


def default_probability(model: GBTClassificationModel, features: Column) -> Column:
    """Return the class 1 probability that ``model`` predicts for an array column of encoded ``features``."""
    splits, leaf_values = _parse_trees(model)
    lookup_tables = {
        feature: _compute_reachable_leaves(feature_splits, len(leaf_values))
        for feature, feature_splits in splits.items()
    }
    # If a tree spans several bitmask words, all but one end up zero. These select the 0.0 padded after their last leaf.
    padded_values = np.pad(np.reshape(leaf_values, (-1, _WORD_BITS)), ((0, 0), (0, 1)))
    word_offsets = np.arange(0, padded_values.size, _WORD_BITS + 1)

    def compute_margins(feature_matrix: np.ndarray) -> np.ndarray:
        leaf_masks = np.full((len(feature_matrix), len(padded_values)), ~np.uint32(0))
        for feature, (upper_bounds, bin_masks) in lookup_tables.items():
            leaf_masks &= bin_masks.take(
                upper_bounds.searchsorted(feature_matrix[:, feature]), axis=0
            )
        trailing_zeros = np.bitwise_count(~leaf_masks & (leaf_masks - 1))
        # Sum sequentially, tree by tree, so that a row's floating-point rounding does not depend on its batch.
        return padded_values.take(word_offsets + trailing_zeros).cumsum(axis=1)[:, -1]

    @arrow_udf("double")
    def probability(batch: pa.Array) -> pa.Array:
        margins = np.empty(len(batch))
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            margins[start : start + len(chunk)] = compute_margins(
                chunk.flatten().to_numpy().reshape(len(chunk), -1)
            )
        return pa.array(1 - 1 / (1 + np.exp(2 * margins)))

    return probability(features)
