"""Grid layout for binned cells: one row per bin of the series feature, one column per bin combination of the rest.

A tree leaf is a bounding box in bin space that covers a subset of the rows and columns. Sums and predictions are
therefore small matrix products over only the leaves that overlap the grid. A grid's ``bins`` hold the bin indices of
its columns, with -1 for the series feature (the one that varies within a column).
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from halocline.operators.binning import MAX_BINS

# Keep each grid small enough to fit in the CPU cache.
MAX_COLUMNS = 1024


def sum_by_column(
    bins: np.ndarray, lengths: np.ndarray, row_ids: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Aggregate series into grid columns. Adjacent series with identical bins share a column.

    ``bins`` and ``lengths`` have one entry per series; ``row_ids`` and ``targets`` have one per example, in series order.
    Returns the column bins, per-cell counts and mean targets, and per-column sums of squared deviations from those means.
    """
    is_column_start = np.r_[True, (bins[:, 1:] != bins[:, :-1]).any(axis=0)]
    column_ids = (is_column_start.cumsum() - 1).repeat(lengths)
    num_columns = is_column_start.sum()
    cell_ids = column_ids * MAX_BINS + row_ids
    counts = np.bincount(cell_ids, minlength=num_columns * MAX_BINS)
    means = np.bincount(cell_ids, targets, len(counts)) / np.maximum(counts, 1)
    scatter = np.bincount(column_ids, (targets - means[cell_ids]) ** 2, num_columns)
    return [
        bins[:, is_column_start],
        counts.reshape(num_columns, -1).T,
        means.reshape(num_columns, -1).T,
        scatter,
    ]


def chunk_into_grids(chunks: Iterable[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """Rechunk `sum_by_column` results into grids of `MAX_COLUMNS` columns. The last grid may be smaller."""
    buffer = []
    for chunk in chunks:
        buffer = [np.concatenate(pair, axis=-1) for pair in zip(buffer, chunk)] or chunk
        while buffer[0].shape[-1] > MAX_COLUMNS:
            yield [array[..., :MAX_COLUMNS] for array in buffer]
            buffer = [array[..., MAX_COLUMNS:] for array in buffer]
    if buffer:
        yield buffer


def extract_leaves(
    trees: Sequence[tuple], num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten trees into inclusive bin bounds (by feature and leaf), leaf values and per-tree leaf offsets."""
    bounds = [np.zeros((2, num_features, 0), np.int8)]
    for levels, _ in trees:
        tree_bounds = np.int8([[[0]] * num_features, [[MAX_BINS - 1]] * num_features])
        for features, thresholds in levels:
            tree_bounds, left = tree_bounds.repeat(2, axis=2), 2 * np.arange(
                len(features)
            )
            tree_bounds[1, features, left] = np.minimum(
                tree_bounds[1, features, left], thresholds
            )
            tree_bounds[0, features, left + 1] = np.maximum(
                tree_bounds[0, features, left + 1], np.add(thresholds, 1)
            )
        bounds.append(tree_bounds)
    values = np.array(
        [value for _, leaf_values in trees for value in leaf_values], float
    )
    return (
        np.concatenate(bounds, axis=2),
        values,
        np.cumsum([tree_bounds.shape[2] for tree_bounds in bounds]),
    )


def predict_grid(leaves: tuple, bins: np.ndarray) -> np.ndarray:
    """Return the summed tree predictions for each cell, given ``leaves`` from `extract_leaves`."""
    bounds, values, _ = leaves
    leaf_ids, row_mask, column_mask = _leaf_coverage(bounds, bins)
    row_values = row_mask * values[leaf_ids, None]
    covers_all_columns = column_mask.all(axis=1)
    # Merge the leaves that cover every column into a single term.
    row_values = np.vstack(
        [row_values[~covers_all_columns], row_values[covers_all_columns].sum(axis=0)]
    )
    return np.dot(
        row_values.T,
        np.vstack([column_mask[~covers_all_columns], np.ones(bins.shape[1])]),
    )


def accumulate_grid_histograms(
    leaves: tuple,
    bins: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
    histograms: np.ndarray,
) -> None:
    """Add the cells' ``counts`` and residual ``sums`` to ``histograms``, by leaf, feature and bin.

    Each tree uses the residuals of the preceding trees, so their predictions are subtracted from ``sums`` in place.
    """
    bounds, values, tree_offsets = leaves
    leaf_ids, *masks = _leaf_coverage(bounds, bins)
    row_mask, column_mask = (mask.astype(float) for mask in masks)
    by_row = np.empty((2, *row_mask.shape))
    by_column = np.empty((2, *column_mask.shape))
    by_row[0], by_column[0] = column_mask @ counts.T, row_mask @ counts
    for tree_slice in itertools.starmap(
        slice, itertools.pairwise(leaf_ids.searchsorted(tree_offsets))
    ):
        by_row[1, tree_slice], by_column[1, tree_slice] = (
            column_mask[tree_slice] @ sums.T,
            row_mask[tree_slice] @ sums,
        )
        if tree_slice.stop < len(leaf_ids):
            predictions = np.dot(
                row_mask[tree_slice].T * values[leaf_ids[tree_slice]],
                column_mask[tree_slice],
            )
            sums -= np.multiply(predictions, counts, out=predictions)
    by_column = (by_column * column_mask).reshape(-1, bins.shape[1])
    for feature, (feature_bins, min_bin, max_bin) in enumerate(
        zip(bins, bins.min(axis=1), bins.max(axis=1))
    ):
        if min_bin < 0:
            histograms[:, leaf_ids, feature] += by_row * row_mask
        else:
            one_hot = (
                feature_bins == np.arange(min_bin, max_bin + 1, dtype=np.int8)[:, None]
            ).astype(float)
            histograms[:, leaf_ids, feature, min_bin : max_bin + 1] += (
                by_column @ one_hot.T
            ).reshape(2, -1, len(one_hot))


def _leaf_coverage(
    bounds: np.ndarray, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of the leaves that overlap a grid, and masks of the rows and columns each one covers."""
    series_feature = bins[:, 0].argmin()
    min_bins = bins.min(axis=1)[:, None]
    max_bins = bins.max(axis=1)[:, None]
    min_bins[series_feature], max_bins[series_feature] = 0, MAX_BINS - 1
    leaf_ids = np.flatnonzero(
        (np.maximum(bounds[0], min_bins) <= np.minimum(bounds[1], max_bins)).all(axis=0)
    )
    lower, upper = bounds[:, :, leaf_ids]
    needs_filter = (lower > min_bins) | (upper < max_bins)
    needs_filter[series_feature] = False
    column_mask = np.ones((len(leaf_ids), bins.shape[1]), bool)
    row_bins = np.arange(MAX_BINS, dtype=np.int8)
    for feature in np.flatnonzero(needs_filter.any(axis=1)):
        indices = np.flatnonzero(needs_filter[feature])
        column_mask[indices] &= (lower[feature, indices, None] <= bins[feature]) & (
            bins[feature] <= upper[feature, indices, None]
        )
    return (
        leaf_ids,
        (lower[series_feature, :, None] <= row_bins)
        & (row_bins <= upper[series_feature, :, None]),
        column_mask,
    )
