"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

Each rule is grown by information gain on two thirds of the examples that no earlier rule covers,
then pruned to the prefix that scores best on the held-out third (Fürnkranz and Widmer, 1994).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tractwise.functions.sql import Sql, identifier, literal

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, examples: Examples) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (examples[self.feature] > self.threshold) == self.above

    def sql(self) -> Sql:
        """Render the condition as a SQL predicate on the column named after the feature."""
        return f"{identifier(self.feature)} {self._sign} {literal(self.threshold)}"

    def __str__(self) -> str:
        return f"{self.feature} {self._sign} {self.threshold:.4g}"

    @property
    def _sign(self) -> str:
        return ">" if self.above else "<="


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. Rows that match no rule are kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Sql:
        """Build a ``CASE`` expression giving the text of a row's first matching rule, or null."""
        branches = " ".join(
            f"WHEN {' AND '.join(condition.sql() for condition in rule)} "
            f"THEN {literal(' and '.join(map(str, rule)))}"
            for rule in self.rules
        )
        return f"CASE {branches} END" if branches else "string(NULL)"


def learn_decision_list(
    examples: Examples,
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules one at a time to cover the examples flagged by ``is_bad``.

    Learning stops at the first rule that covers fewer than ``min_support`` bad examples, or whose
    precision is below ``min_precision`` on either all remaining examples or the holdout set.
    No rules are learned unless both classes are present.
    """
    rules, remaining = [], np.ones(len(is_bad), bool)
    while True:
        holdout = _holdout_mask(remaining & is_bad) | _holdout_mask(remaining & ~is_bad)
        unpruned_rule = _grow_rule(examples, is_bad, remaining & ~holdout)
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, examples, is_bad, holdout)
        covered = _coverage_mask(rule, examples) & remaining
        meets_precision = all(
            is_bad[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & holdout)
        )
        if not meets_precision or is_bad[covered].sum() < min_support:
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _holdout_mask(mask: np.ndarray) -> np.ndarray:
    return mask & (np.cumsum(mask) % 3 == 0)


def _coverage_mask(rule: Sequence[Condition], examples: Examples) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(examples) for condition in rule])


def _grow_rule(examples: Examples, is_bad: np.ndarray, mask: np.ndarray) -> Rule:
    """Greedily add conditions until only bad examples are covered or no split has positive gain."""
    rule = []
    while is_bad[mask].any() and not is_bad[mask].all():
        splits = [
            split
            for feature, values in examples.items()
            for split in _best_splits(feature, values[mask], is_bad[mask])
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        mask = mask & condition.holds(examples)
    return tuple(rule)


def _best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the gain, margin and condition of a feature's best threshold in each direction.

    The margin is the gap around the threshold in standard deviations, and breaks ties in gain.
    """
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    total_below = np.cumsum(np.bincount(inverse_indices))[:-1]
    bad_below = np.cumsum(np.bincount(inverse_indices, is_bad))[:-1]
    counts_by_side = {
        False: (bad_below, total_below),
        True: (is_bad.sum() - bad_below, len(is_bad) - total_below),
    }
    splits = []
    for above, (true_positives, covered) in counts_by_side.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / covered / is_bad.mean()
        )
        best_index = int(gains.argmax())
        low, high = unique_values[best_index : best_index + 2]
        threshold = min((low + high) / 2, np.nextafter(high, low))
        condition = Condition(feature, above, float(threshold))
        splits.append(
            (round(gains[best_index], 9), (high - low) / values.std(), condition)
        )
    return splits


def _prune_rule(
    rule: Rule, examples: Examples, is_bad: np.ndarray, holdout: np.ndarray
) -> Rule:
    """Return the shortest prefix that maximizes true minus false positives on the holdout set."""

    def score_prefix(prefix: Rule) -> int:
        covered_labels = is_bad[_coverage_mask(prefix, examples) & holdout]
        return 2 * int(covered_labels.sum()) - len(covered_labels)

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
