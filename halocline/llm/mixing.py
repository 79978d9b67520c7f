"""Mix sources to target weights by allocating a token budget top-down through a tree. Spark SQL only.

Planning uses only ids and token counts. It produces one sampling cutoff per leaf, which is then used to
filter the documents, so texts are not shuffled unless there are too many leaves to broadcast.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from halocline.functions.sql import literal, literal_list, aliased_columns, quoted
from halocline.llm.frames import pack_columns, unpack_columns
from halocline.operators.columns import with_expressions
from halocline.operators.skew import salted_join
from halocline.runtime import materialize

# Maps the column of each tree level, from the top down, to the weights of its nodes relative to their siblings.
# A weight is keyed by the column value or by the full path to one node. The path takes precedence.
Weights = Mapping[str, Mapping[str | None | tuple, float]]


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    default_weight: float = 1.0,
) -> DataFrame:
    """Sample documents to fill each leaf's ``n_tokens`` budget, with one row per zero-based ``epoch`` that selects them.

    Budgets are computed as in `leaf_budgets`. Each epoch has its own seeded ordering of a leaf's
    documents, and the leaf takes the shortest prefix of its epochs that reaches its budget. Documents are
    never truncated, so a leaf exceeds its budget by less than one document. Rows with the same ``doc_id``,
    including null, are selected together. Null token counts are treated as 0, and a leaf without tokens is
    skipped. All columns are preserved except an existing ``epoch``. Empty input produces empty output.
    """
    packed = _with_path_and_tokens(documents, weights)
    # Counting tokens can be expensive. Materialize the counts so that later steps do not recompute them.
    token_counts = materialize(packed.drop("box"))
    budgets = _compute_budgets(
        token_counts, weights, budget_share, max_epochs, default_weight
    )
    leaves = materialize(
        budgets.selectExpr(
            "path", "docs", "budget DIV tokens AS epochs", "budget % tokens AS rest"
        )
    )
    plan = materialize(
        leaves.join(
            _find_sampling_cutoffs(token_counts, leaves, seed), "path", "left"
        ).select("path", "epochs", "cut")
    )
    joined = salted_join(packed, plan, ["path"], "doc_id")
    sampled = with_expressions(
        joined, copies=f"epochs + if({_sampling_key(seed)} <= cut, 1, 0)"
    ).filter("copies > 0")
    return unpack_columns(sampled, epoch="explode(sequence(0, int(copies) - 1))")


def leaf_budgets(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    default_weight: float = 1.0,
) -> DataFrame:
    """Return one row per leaf with its ``path``, its ``docs`` and ``tokens`` counts, and its token ``budget``.

    The root's budget is ``budget_share`` times the total token count, and each node splits its budget
    among its children by weight. A leaf can supply at most ``max_epochs`` times its tokens. Budget that a
    node cannot fill is redistributed to its siblings first, and any remainder to its parent's siblings.
    Null is treated as a regular value, and a node with weight 0 gets no budget.
    """
    return _compute_budgets(
        _with_path_and_tokens(documents, weights),
        weights,
        budget_share,
        max_epochs,
        default_weight,
    )


def _compute_budgets(
    token_counts: DataFrame,
    weights: Weights,
    budget_share: float,
    max_epochs: int,
    default_weight: float,
) -> DataFrame:
    weight_exprs = [
        _weight(depth, level_weights, default_weight)
        for depth, level_weights in enumerate(weights.values(), 1)
    ]
    leaf_totals = (
        token_counts.groupBy("path")
        .agg(*aliased_columns(docs="count(*)", tokens="sum(tokens)"))
        .filter("tokens > 0")
    )
    has_positive_weights = " AND ".join(f"{weight} > 0" for weight in weight_exprs)
    leaves = materialize(
        with_expressions(
            leaf_totals,
            supply=f"if({has_positive_weights}, tokens * {max_epochs:d}, 0)",
        )
    )
    (total_budget,) = leaves.selectExpr(
        f"least(bigint(round(sum(tokens) * {literal(float(budget_share))})), sum(supply))"
    ).first()
    parents = None
    for depth, weight in enumerate(weight_exprs, 1):
        nodes = leaves.filter("supply > 0").groupBy(
            *aliased_columns(path=f"slice(path, 1, {depth})")
        )
        children = with_expressions(
            nodes.agg(*aliased_columns(supply="sum(supply)")),
            weight=weight,
            parent=f"slice(path, 1, {depth - 1})",
        )
        if parents is None:
            parents = _allocate_budget(
                with_expressions(children, available=f"{total_budget or 0}L")
            )
        else:
            parents = _allocate_budget(
                children.join(parents.toDF("parent", "available"), "parent")
            )
    return leaves.join(parents, "path", "left").selectExpr(
        "path", "docs", "tokens", "coalesce(budget, 0) AS budget"
    )


def _with_path_and_tokens(documents: DataFrame, weights: Weights) -> DataFrame:
    path = f"array({', '.join(f'string({quoted(level)})' for level in weights)})"
    return pack_columns(
        documents, doc_id="doc_id", path=path, tokens="greatest(bigint(n_tokens), 0)"
    )


def _weight(depth: int, level_weights: Mapping, default_weight: float) -> str:
    by_path = [
        (f"slice(path, 1, {depth}) = array({literal_list(k)})", w)
        for k, w in level_weights.items()
        if type(k) is tuple
    ]
    by_value = [
        (f"path[{depth - 1}] <=> {literal(k)}", w)
        for k, w in level_weights.items()
        if type(k) is not tuple
    ]
    cases = [*by_path, *by_value, ("true", default_weight)]
    return f"CASE {' '.join(f'WHEN {condition} THEN {literal(float(weight))}' for condition, weight in cases)} END"


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split the ``available`` budget among siblings by water-filling: each gets ``min(supply, level * weight)``.

    Children saturate in order of supply per weight. Each child's candidate level assumes that only the
    children before it saturate. No candidate is too high and one is exact, so the maximum is the true
    level. Rounding the running total keeps the sum exact.
    """
    sibling_window = "PARTITION BY parent ORDER BY supply / weight, path"
    ascending_window = f"({sibling_window})"
    descending_window = "(PARTITION BY parent ORDER BY supply / weight DESC, path DESC)"
    levels = with_expressions(
        children,
        level=f"(available - sum(supply) OVER {ascending_window} + supply) / sum(weight) OVER {descending_window}",
    )
    shares = with_expressions(
        levels, share="least(supply, weight * max(level) OVER (PARTITION BY parent))"
    )
    running_totals = with_expressions(
        shares, total=f"bigint(round(sum(share) OVER {ascending_window}))"
    )
    return running_totals.selectExpr(
        "path",
        f"least(total - lag(total, 1, 0) OVER ({sibling_window}), supply) AS budget",
    )


def _sampling_key(seed: int) -> str:
    """Return SQL for a row's sort key in the partial epoch that follows the full epochs."""
    return f"struct(shiftrightunsigned(xxhash64({seed:d}L, epochs, doc_id), 11) AS draw, doc_id)"


def _find_sampling_cutoffs(
    token_counts: DataFrame, leaves: DataFrame, seed: int
) -> DataFrame:
    """Return the sampling key of the last document needed to fill each leaf's remaining budget (``rest``), if any.

    A leaf of n documents is split into sqrt(n) buckets by key range. The bucket totals identify the one that
    contains the cutoff, and only that bucket is sorted, so no task gets much more than sqrt(n) rows of even
    the largest leaf.
    """
    keyed = with_expressions(
        salted_join(token_counts, leaves.filter("rest > 0"), ["path"], "doc_id"),
        place=_sampling_key(seed),
    )
    bucketed = with_expressions(
        keyed, bucket="floor(place.draw / pow(2, 53) * ceil(sqrt(docs)))"
    )

    def find_cutoff_rows(totals: DataFrame, order_column: str) -> DataFrame:
        preceding_tokens = (
            f"sum(tokens) OVER (PARTITION BY path ORDER BY {order_column}) - tokens"
        )
        return with_expressions(totals, rest=f"rest - ({preceding_tokens})").filter(
            "rest BETWEEN 1 AND tokens"
        )

    cutoff_buckets = find_cutoff_rows(
        bucketed.groupBy("path", "rest", "bucket").agg(
            *aliased_columns(tokens="sum(tokens)")
        ),
        "bucket",
    )
    candidates = salted_join(
        bucketed.drop("rest"),
        materialize(cutoff_buckets.drop("tokens")),
        ["path", "bucket"],
        "doc_id",
    )
    key_totals = candidates.groupBy("path", "rest", "place").agg(
        *aliased_columns(tokens="sum(tokens)")
    )
    return find_cutoff_rows(key_totals, "place").selectExpr("path", "place AS cut")
