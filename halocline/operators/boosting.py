"""Histogram-based gradient-boosted regression trees, with one pass per tree and early stopping.

The examples are read only to bin the features and to aggregate them into cells, one per bin combination.
Later passes read only these cells. Each task sums the residuals by node, feature and bin, and only those
histograms are collected to the driver.

A pass can add one level to a tree. To avoid a pass per level, training is pipelined: every pass starts a
new tree and grows all unfinished trees together, each on the current residuals of the preceding trees. By
the time a tree gets its last level, those trees are finished, so its leaves are fitted to the true residuals.
"""

import itertools
import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr
from pyspark.sql.types import BinaryType, StructType

from halocline.functions.sql import aliased_columns
from halocline.operators.binning import (
    MAX_BINS,
    as_number,
    quantile_bin_edges,
    aggregate_by_bins,
    with_bins,
)
from halocline.operators.columns import with_expressions, union_by_name
from halocline.operators.grids import (
    accumulate_grid_histograms,
    chunk_into_grids,
    extract_leaves,
    predict_grid,
    sum_by_column,
)
from halocline.operators.scoring import build_leaf_tables, score
from halocline.operators.series import explode_series, get_array_columns
from halocline.runtime import get_shared_folder

# Every tree is a Spark job, so tasks should not be tiny.
ROWS_PER_TASK = 40_000

# With more tasks than this, histograms are pre-aggregated in this many partitions before being collected.
MAX_COLLECTED_SUMS = 32

# Number of rounds between updates of the stored residuals. In between, each pass applies the newer trees.
ROUNDS_PER_CHECKPOINT = 16

# Skew threshold: a grid column with more series than this is spread across all tasks.
MAX_SERIES_PER_COLUMN = 10_000

_BLOCK_SCHEMA = "validates boolean, is_grid boolean, bins binary, counts binary, residuals binary, scatter double"
_SUMS_SCHEMA = StructType().add("sums", BinaryType())


class NoExamplesError(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters.

    Training runs for at most ``rounds`` rounds, stopping early after ``patience`` rounds with no lower validation error.
    """

    rounds: int = 100
    patience: int = 50
    depth: int = 5
    step: float = 0.3

    def __post_init__(self):
        if min(self.rounds, self.depth) < 1:
            raise ValueError(
                "Boosting needs at least one round, and trees of at least one level."
            )


class Tree(NamedTuple):
    """A regression tree, stored as per-level splits and leaf ``values``.

    Each level lists every node's split feature and threshold, which is the last bin that goes left.
    The children of node n are nodes 2n and 2n + 1 of the next level. A node that does not split sends all bins left.
    """

    levels: Sequence[tuple[list[int], list[int]]] = ()
    values: Sequence[float] = (0.0,)


class Ensemble(NamedTuple):
    """A fitted model: each feature's bin edges (``cuts``) and the trees whose outputs are added to the ``mean`` target."""

    cuts: list[list[float]]
    mean: float
    trees: list[Tree]

    @classmethod
    def from_json(cls, text: str) -> "Ensemble":
        payload = json.loads(text)
        return cls(
            payload["cuts"],
            payload["mean"],
            [Tree(**tree) for tree in payload["trees"]],
        )

    def to_json(self) -> str:
        return json.dumps(
            self._asdict() | {"trees": [tree._asdict() for tree in self.trees]}
        )

    def prediction(self, features: Sequence[str]) -> Column:
        """Return a prediction column from numeric feature expressions, given in the order used for training."""
        cuts = self.cuts
        mean = self.mean
        leaf_tables = build_leaf_tables(self.trees, len(self.cuts))
        if len(features) != len(cuts):
            raise ValueError(
                f"The trees were fitted on {len(cuts)} features, not {len(features)}."
            )

        def predict(*columns: pa.Array) -> pa.Array:
            bins = np.array(
                [
                    np.searchsorted(edges, column.to_numpy())
                    for edges, column in zip(cuts, columns)
                ],
                np.int8,
            )
            return pa.array(mean + score(*leaf_tables, bins))

        return arrow_udf(predict, "double")(
            *(expr(as_number(feature)) for feature in features)
        )


class BoostingResult(NamedTuple):
    """The ``ensemble`` truncated to the best round, and the training and validation RMSE after each fitted round."""

    ensemble: Ensemble
    training_errors: list[float]
    validation_errors: list[float]

    @property
    def best_round(self) -> int:
        return len(self.ensemble.trees)

    @property
    def last_round(self) -> int:
        return len(self.training_errors)


def boost(
    training_df: DataFrame,
    validation_df: DataFrame,
    features: list[str],
    target: str,
    params: Boosting,
    along: str | None = None,
) -> BoostingResult:
    """Fit an ensemble on all training examples. If the validation set is empty, every round is fitted and kept.

    Targets must be finite. Missing feature values follow the same branch as the largest values. If examples form
    series that vary in only one feature, pass it as ``along`` so that large inputs are processed a whole series
    at a time; see `halocline.operators.grids`. It is much cheaper still to supply each series as one row, with
    ``along`` and ``target`` as array columns; see `halocline.operators.series`.
    """
    spark = training_df.sparkSession
    is_array_input = along in get_array_columns(training_df)
    cuts, num_examples = quantile_bin_edges(
        training_df, features, along if is_array_input else None
    )
    if not num_examples:
        raise NoExamplesError("There are no examples to train on.")
    examples_df = union_by_name(
        [
            with_expressions(training_df, validates="false"),
            with_expressions(validation_df, validates="true"),
        ]
    )
    # Tasks stream their blocks, so one per core is enough. Extra tasks would add overhead to every pass.
    tasks = min(
        spark.sparkContext.defaultParallelism, 1 + num_examples // ROWS_PER_TASK
    )
    if along and num_examples >= ROWS_PER_TASK:
        array_exprs = (
            (along, target)
            if is_array_input
            else (f"array({along})", f"array({target})")
        )
        blocks = _build_grid_blocks(
            examples_df, features, cuts, features.index(along), *array_exprs, tasks
        )
    else:
        flat_df = (
            explode_series(examples_df, [along, target])
            if is_array_input
            else examples_df
        )
        blocks = _build_list_blocks(
            aggregate_by_bins(flat_df, features, cuts, target, by="validates"), tasks
        )
    get_shared_folder(spark)
    blocks = blocks.checkpoint()

    _, (counts, sums) = _one_pass(blocks, tasks, len(features), [], [Tree()])
    mean = float(sums[0, 0].sum() / counts[0, 0].sum())
    trees = []
    training_errors = []
    validation_errors = []
    for tree, (training_error, *validation_error) in _run_boosting_rounds(
        blocks, tasks, len(features), mean, params
    ):
        trees.append(tree)
        training_errors.append(training_error)
        validation_errors += validation_error
        best_round = (
            validation_errors.index(min(validation_errors)) + 1
            if validation_errors
            else len(trees)
        )
        if len(trees) == params.rounds or (
            validation_errors and len(trees) - best_round >= params.patience
        ):
            return BoostingResult(
                Ensemble(cuts, mean, trees[:best_round]),
                training_errors,
                validation_errors,
            )


def _build_list_blocks(cells: DataFrame, tasks: int) -> DataFrame:
    """Pack cells into list blocks. Sorting makes the sums, and therefore split tie-breaking, deterministic."""
    return (
        cells.repartition(tasks, "bins")
        .sortWithinPartitions("validates", "bins")
        .mapInArrow(_pack_lists, _BLOCK_SCHEMA)
    )


def _build_grid_blocks(
    series_df: DataFrame,
    features: list[str],
    cuts: list[list[float]],
    along: int,
    steps: str,
    targets: str,
    tasks: int,
) -> DataFrame:
    """Repartition whole series, with their ``steps`` and ``targets`` arrays, by grid column and pack them into blocks.

    Columns are sorted by their first feature, so each grid spans few of that feature's bins and most leaves can be skipped.
    """
    array_cols = aliased_columns(
        steps=f"CAST({steps} AS ARRAY<DOUBLE>)",
        targets=f"CAST({targets} AS ARRAY<DOUBLE>)",
    )
    feature_cuts = [
        ("0", []) if i == along else pair for i, pair in enumerate(zip(features, cuts))
    ]
    sort_prefix = (
        f"bigint(validates) * {MAX_BINS} + coalesce(get(bins, {int(along == 0)}), 0)"
    )
    binned_df = with_expressions(
        with_bins(series_df, *zip(*feature_cuts), ["validates", *array_cols]),
        place=f"shiftleft({sort_prefix}, 56) + shiftrightunsigned(xxhash64(bins), 8)",
    )
    skewed_keys_df = broadcast(
        binned_df.groupBy("place").count().filter(f"count > {MAX_SERIES_PER_COLUMN}")
    )
    partition_key = expr("if(count IS NULL, place, xxhash64(steps, targets))")
    sorted_df = (
        binned_df.join(skewed_keys_df, "place", "left")
        .repartition(tasks, partition_key)
        .sortWithinPartitions("place")
    )
    return sorted_df.drop("place", "count").mapInArrow(
        partial(_pack_grids, along, cuts[along]), _BLOCK_SCHEMA
    )


def _run_boosting_rounds(
    blocks: DataFrame, tasks: int, width: int, mean: float, params: Boosting
) -> Iterator[tuple[Tree, list[float]]]:
    """Yield each finished tree with the resulting training RMSE and, if there is a validation set, validation RMSE."""
    finished, growing = [Tree(values=[mean])], []
    for passes_done in itertools.count():
        growing.append(Tree())
        (counts, squared_errors), histograms = _one_pass(
            blocks, tasks, width, finished, growing
        )
        if passes_done >= params.depth:
            yield finished[-1], np.sqrt(
                squared_errors[counts > 0] / counts[counts > 0]
            ).tolist()
        if len(finished) == ROUNDS_PER_CHECKPOINT:
            blocks = blocks.mapInArrow(
                partial(_update_residuals, width, _plain(finished)), _BLOCK_SCHEMA
            ).checkpoint()
            finished = []
        histograms_by_tree = np.split(
            histograms, np.cumsum([len(tree.values) for tree in growing]), axis=1
        )
        growing = [
            _split_leaves(tree, *tree_histograms, params.step)
            for tree, tree_histograms in zip(growing, histograms_by_tree)
        ]
        if len(growing[0].levels) == params.depth:
            finished.append(growing.pop(0))


def _split_leaves(
    tree: Tree, counts: np.ndarray, sums: np.ndarray, step: float
) -> Tree:
    """Split each leaf to minimize the squared error. Ties go to the lowest feature and bin index."""
    left_counts = counts.cumsum(axis=2)
    left_sums = sums.cumsum(axis=2)
    right_counts = left_counts[..., -1:] - left_counts
    right_sums = left_sums[..., -1:] - left_sums
    left_means = left_sums / np.maximum(left_counts, 1)
    right_means = right_sums / np.maximum(right_counts, 1)
    gains = (
        np.sqrt(left_counts * right_counts) * np.abs(left_means - right_means)
    ).reshape(len(counts), -1)
    best_splits = np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), MAX_BINS - 1)
    split_indices = np.arange(len(counts)), *np.divmod(best_splits, MAX_BINS)
    values = step * np.column_stack(
        [left_means[split_indices], right_means[split_indices]]
    )
    return Tree(
        [*tree.levels, (split_indices[1].tolist(), split_indices[2].tolist())],
        values.ravel().tolist(),
    )


def _one_pass(
    blocks: DataFrame, tasks: int, width: int, finished: list[Tree], growing: list[Tree]
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate errors and histograms over all blocks; see `_unpack_stats`. ``width`` is the number of features."""
    stats_df = blocks.mapInArrow(
        partial(_compute_partition_stats, width, _plain(finished), _plain(growing)),
        _SUMS_SCHEMA,
    )
    if tasks > MAX_COLLECTED_SUMS:
        repartitioned_df = with_expressions(
            stats_df, task="spark_partition_id()"
        ).repartition(MAX_COLLECTED_SUMS, "task")
        stats_df = repartitioned_df.sortWithinPartitions("task").mapInArrow(
            _merge_stats, _SUMS_SCHEMA
        )
    return _unpack_stats(
        sum(np.frombuffer(row.sums) for row in stats_df.collect()), width
    )


def _plain(trees: Iterable[Tree]) -> list[tuple]:
    """Convert trees to plain tuples for serialization to tasks."""
    return list(map(tuple, trees))


def _pack_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for validates, bins, cells in _split_train_validation(batches):
        yield _serialize_block(
            validates,
            bins,
            *(cells[name].to_numpy() for name in ("count", "mean", "scatter")),
        )


def _pack_grids(
    along: int, cuts: list[float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def aggregate_series(bins: np.ndarray, series: pa.RecordBatch) -> list[np.ndarray]:
        steps, targets = (
            series[name].flatten().to_numpy(zero_copy_only=False)
            for name in ("steps", "targets")
        )
        bins[along], lengths = (
            -1,
            series["steps"].value_lengths().fill_null(0).to_numpy(),
        )
        return sum_by_column(bins, lengths, np.searchsorted(cuts, steps), targets)

    for validates, chunks in itertools.groupby(
        _split_train_validation(batches), lambda chunk: chunk[0]
    ):
        for grid in chunk_into_grids(
            aggregate_series(bins, series) for _, bins, series in chunks
        ):
            yield _serialize_block(validates, *grid)


def _split_train_validation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, np.ndarray, pa.RecordBatch]]:
    """Split batches sorted by ``validates`` into training and validation rows.

    Yields the validation flag, the bin matrix (one row per feature) and the matching rows.
    """
    for batch in batches:
        flags = batch["validates"].to_numpy(zero_copy_only=False)
        for validates in np.unique(flags).tolist():
            rows = (
                batch
                if flags[0] == flags[-1]
                else batch.filter(pa.array(flags == validates))
            )
            yield validates, rows["bins"].flatten().to_numpy().reshape(
                rows.num_rows, -1
            ).T.copy(), rows


def _serialize_block(
    validates: bool,
    bins: np.ndarray,
    counts: np.ndarray,
    means: np.ndarray,
    scatter: np.ndarray,
) -> pa.RecordBatch:
    """Serialize a list or grid of cells as one row of raw buffers, to avoid per-value conversion in each pass."""
    block = {
        "validates": validates,
        "is_grid": means.ndim == 2,
        "bins": bins.tobytes(),
        "counts": counts.astype(np.min_scalar_type(counts.max())).tobytes(),
        "residuals": means[counts > 0].tobytes(),
        "scatter": float(scatter.sum()),
    }
    return pa.RecordBatch.from_pylist([block])


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch], width: int, finished: list[tuple]
) -> Iterator[tuple]:
    """Yield each block with its bins, counts, non-empty cell indices and their residuals after the ``finished`` trees."""
    leaves = extract_leaves(finished, width)
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        bins, counts, stored_residuals = (
            block[name][0].as_buffer() for name in ("bins", "counts", "residuals")
        )
        bins = np.frombuffer(bins, np.int8).reshape(width, -1)
        predictions = (
            predict_grid(leaves, bins)
            if block["is_grid"][0].as_py()
            else _predict_cells(finished, bins)
        )
        counts = np.frombuffer(counts, f"u{counts.size // predictions.size}").reshape(
            predictions.shape
        )
        nonempty_indices = np.flatnonzero(counts > 0)
        yield block, bins, counts, nonempty_indices, np.frombuffer(
            stored_residuals
        ) - predictions.take(nonempty_indices)


def _update_residuals(
    width: int, finished: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, *_, residuals in _deserialize_blocks(batches, width, finished):
        yield pa.RecordBatch.from_pylist(
            [block.to_pylist()[0] | {"residuals": residuals.tobytes()}]
        )


def _compute_partition_stats(
    width: int,
    finished: list[tuple],
    growing: list[tuple],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's errors and histograms, packed into one row; see `_unpack_stats`."""
    sums = np.zeros(
        4 + 2 * sum(len(values) for _, values in growing) * width * MAX_BINS
    )
    (errors, histograms), leaves = _unpack_stats(sums, width), extract_leaves(
        growing, width
    )
    for block, bins, counts, nonempty_indices, residuals in _deserialize_blocks(
        batches, width, finished
    ):
        weights = counts.take(nonempty_indices).astype(float)
        validates = block["validates"][0].as_py()
        errors[:, int(validates)] += (
            weights.sum(),
            block["scatter"][0].as_py() + (weights * residuals**2).sum(),
        )
        if validates:
            continue
        if block["is_grid"][0].as_py():
            residual_sums = np.zeros(counts.size)
            residual_sums[nonempty_indices] = weights * residuals
            accumulate_grid_histograms(
                leaves,
                bins,
                counts.astype(float),
                residual_sums.reshape(counts.shape),
                histograms,
            )
        else:
            _accumulate_list_histograms(growing, bins, weights, residuals, histograms)
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _accumulate_list_histograms(
    trees: list[tuple],
    bins: np.ndarray,
    counts: np.ndarray,
    residuals: np.ndarray,
    histograms: np.ndarray,
) -> None:
    """Add a list of cells to ``histograms`` in place, as `accumulate_grid_histograms` does for a grid."""
    histograms_by_tree = np.split(
        histograms, np.cumsum([len(values) for _, values in trees]), axis=1
    )
    for (levels, values), tree_histograms in zip(trees, histograms_by_tree):
        leaf_ids = _leaf_indices(levels, bins)
        flat_indices = leaf_ids * MAX_BINS + bins
        for histogram, weights in zip(tree_histograms, (counts, counts * residuals)):
            for feature, indices in enumerate(flat_indices):
                histogram[:, feature] += np.bincount(
                    indices, weights, len(values) * MAX_BINS
                ).reshape(-1, MAX_BINS)
        residuals = residuals - np.take(values, leaf_ids)


def _merge_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "sums": [
                    sum(
                        np.frombuffer(sums.as_buffer()) for sums in batch["sums"]
                    ).tobytes()
                ]
            }
        )


def _unpack_stats(sums: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split a flat statistics buffer into two views.

    The first holds the counts and squared errors of the training and validation sets. The second holds
    histograms of training counts and residual sums by node, feature and bin.
    """
    return sums[:4].reshape(2, 2), sums[4:].reshape(2, -1, width, MAX_BINS)


def _leaf_indices(levels: Sequence[tuple], bins: np.ndarray) -> np.ndarray:
    """Return each cell's leaf index.

    For shallow trees, evaluating every split on whole byte arrays is faster than looking up each cell's split.
    """
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(2 ** len(levels) - 1))
    for features, thresholds in levels:
        node_mask = nodes == np.arange(len(features), dtype=nodes.dtype)[:, None]
        nodes = (
            nodes
            + nodes
            + (node_mask & (bins[features] > np.int8(thresholds)[:, None])).any(axis=0)
        )
    return nodes.astype(np.intp)


def _predict_cells(trees: list[tuple], bins: np.ndarray) -> np.ndarray:
    return sum(
        (np.take(values, _leaf_indices(levels, bins)) for levels, values in trees),
        np.zeros(bins.shape[1]),
    )
