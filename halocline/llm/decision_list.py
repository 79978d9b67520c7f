"""Learn ordered threshold rules by sequential covering (Cohen, 1995) and compile them to a Spark CASE expression."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from halocline.functions.sql import literal, quoted

MAX_CONDITIONS = 4

# Minimum support (rows covered) and precision on the validation set for a rule to be accepted.
MIN_SUPPORT = 2
MIN_PRECISION = 0.7

Table = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, table: Table) -> np.ndarray:
        return (table[self.feature] > self.threshold) == self.above

    def sql(self) -> str:
        return f"{quoted(self.feature)} {'>' if self.above else '<='} {literal(self.threshold)}"

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def learn_rules(table: Table, is_target: np.ndarray) -> list[Rule]:
    """Learn rules that match the target rows, in evaluation order. Input rows should be in random order.

    Each rule is grown on two thirds of the rows not yet covered and pruned on the held-out third.
    Learning stops at the first rule that fails validation. Ties between splits go to the widest margin.
    """
    rules = []
    uncovered = np.ones(len(is_target), bool)
    while (uncovered & is_target).any():
        validation_mask = np.zeros_like(uncovered)
        for class_mask in (is_target, ~is_target):
            validation_mask[np.flatnonzero(uncovered & class_mask)[1::3]] = True
        rule = _prune_rule(
            _grow_rule(table, is_target, uncovered & ~validation_mask),
            table,
            is_target,
            validation_mask,
        )
        covered = _coverage_mask(rule, table, validation_mask)
        if (
            not rule
            or covered.sum() < MIN_SUPPORT
            or is_target[covered].mean() < MIN_PRECISION
        ):
            break
        rules.append(rule)
        uncovered &= ~_coverage_mask(rule, table, uncovered)
    return rules


def first_match(rules: list[Rule]) -> str:
    """Build an expression that returns the description of the first matching rule, or null if none matches."""
    cases = [
        f"WHEN {' AND '.join(c.sql() for c in rule)} THEN {literal(describe(rule))}"
        for rule in rules
    ]
    return f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS string)"


def describe(rule: Rule) -> str:
    return " and ".join(map(str, rule))


def _coverage_mask(rule: Rule, table: Table, mask: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.holds(table) for condition in rule)]
    )


def _grow_rule(table: Table, is_target: np.ndarray, mask: np.ndarray) -> Rule:
    """Greedily add up to `MAX_CONDITIONS` conditions by gain, until only targets are covered or no split helps."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and 0 < is_target[mask].sum() < mask.sum():
        splits = [
            _find_best_split(name, table[name][mask], is_target[mask], above)
            for name in table
            for above in (True, False)
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule, mask = (*rule, condition), mask & condition.holds(table)
    return rule


def _find_best_split(
    feature: str, values: np.ndarray, is_target: np.ndarray, above: bool
) -> tuple[float, float, Condition]:
    """Return the FOIL gain, margin (in standard deviations) and condition of the best midpoint split."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, Condition(feature, above, 0.0)
    support = np.bincount(value_indices).cumsum()[:-1]
    positives = np.bincount(value_indices, is_target).cumsum()[:-1]
    if above:
        support = len(values) - support
        positives = is_target.sum() - positives
    gains = positives * np.log2(np.maximum(positives, 1) / support / is_target.mean())
    low = unique_values[gains.argmax()]
    high = unique_values[gains.argmax() + 1]
    return (
        gains.max(),
        (high - low) / values.std(),
        Condition(feature, above, float(low + high) / 2),
    )


def _prune_rule(
    rule: Rule, table: Table, is_target: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the best smoothed precision on the rows selected by ``mask``."""

    def smoothed_precision(prefix: Rule) -> float:
        covered = _coverage_mask(prefix, table, mask)
        return (is_target[covered].sum() + 1) / (covered.sum() + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=smoothed_precision,
        default=(),
    )
