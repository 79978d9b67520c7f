"""Tree ensemble scoring with one bitmask lookup per feature instead of a traversal of every tree.

Each feature bin has a mask with one bit per leaf, set if the bin is within that leaf's range. The bitwise
AND of the masks for a row's bins identifies the row's leaves, one per tree.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np

from halocline.operators.binning import MAX_BINS
from halocline.operators.grids import extract_leaves

# Small enough for a chunk's bitmasks to fit in the CPU cache.
ROWS_PER_CHUNK = 256

_WORD_BITS = 32

# A float32 power of two is encoded as its biased exponent, shifted left past the fraction bits.
_EXPONENT_BIAS, _FRACTION_BITS = 127, 23


def build_leaf_tables(
    trees: Sequence[tuple], num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build leaf bitmasks indexed by (feature, bin, word) and leaf values by (word, bit). Trees never share a word."""
    (min_bins, max_bins), leaf_values, tree_offsets = extract_leaves(
        trees, num_features
    )
    leaf_counts = np.diff(tree_offsets)
    aligned_offsets = np.r_[0, np.cumsum(leaf_counts + -leaf_counts % _WORD_BITS)]
    bit_positions = np.arange(len(leaf_values)) + (aligned_offsets - tree_offsets)[
        :-1
    ].repeat(leaf_counts)
    bins = np.arange(MAX_BINS)[:, None]
    in_range = np.zeros((num_features, MAX_BINS, aligned_offsets[-1]), bool)
    padded_values = np.zeros(aligned_offsets[-1])
    in_range[..., bit_positions], padded_values[bit_positions] = (
        min_bins[:, None] <= bins
    ) & (bins <= max_bins[:, None]), leaf_values
    return np.packbits(in_range, axis=-1, bitorder="little").view(
        "<u4"
    ), padded_values.reshape(-1, _WORD_BITS)


def score(masks: np.ndarray, leaf_values: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Sum the tree predictions for ``bins`` (one row per feature), using the output of `build_leaf_tables`."""
    values_by_exponent = np.pad(leaf_values, ((0, 0), (_EXPONENT_BIAS, 0)))
    predictions = np.empty(bins.shape[1])
    offsets = np.arange(len(leaf_values)) * values_by_exponent.shape[1]
    for chunk in (
        slice(start, start + ROWS_PER_CHUNK)
        for start in range(0, len(predictions), ROWS_PER_CHUNK)
    ):
        leaf_bits = reduce(
            np.bitwise_and,
            (
                feature_masks.take(feature_bins[chunk], axis=0)
                for feature_masks, feature_bins in zip(masks, bins)
            ),
        )
        exponents = leaf_bits.astype(np.float32).view(np.int32) >> _FRACTION_BITS
        predictions[chunk] = values_by_exponent.take(offsets + exponents).sum(axis=1)
    return predictions
