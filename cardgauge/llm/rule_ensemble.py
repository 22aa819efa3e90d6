"""Sparse rule ensembles (RuleFit, Friedman and Popescu 2008) evaluated as Spark column expressions.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Lasso regression selects and weights a sparse subset, which keeps the model interpretable.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardgauge.llm.lasso import fit_lasso_logistic, sigmoid

_LEARNING_RATE = 0.5
_MIN_LEAF = 2


class RuleCondition(NamedTuple):
    feature: int
    above: bool
    threshold: float

    def holds(self, features: Sequence[Column] | np.ndarray) -> Column | np.ndarray:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[RuleCondition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model over the features ``names``. Log odds are ``intercept`` plus the weights of matching ``rules``."""

    names: tuple[str, ...]
    intercept: float
    rules: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as an expression over a struct with the fields ``names``."""
        fields = [features[name] for name in self.names]
        terms = [
            F.when(_evaluate_rule(rule, fields), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.2f} always"]
        for rule, weight in sorted(
            self.rules.items(), key=lambda entry: -abs(entry[1])
        ):
            conditions = (
                f"{self.names[idx]} {'>' if above else '<='} {cutoff:.4g}"
                for idx, above, cutoff in rule
            )
            lines.append(f"{weight:+.2f} if {' and '.join(conditions)}")
        return "\n".join(lines)


def fit_rule_ensemble(
    names: Sequence[str],
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    penalty: float,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 ``labels``. ``features`` has one row per name. With no examples, every score is 0.5."""
    rules = _generate_boosted_rules(features, labels, num_trees, max_depth)
    indicators = np.array(
        [labels > 0, *(_evaluate_rule(rule, features) for rule in rules)]
    )
    _, unique_idx, counts = np.unique(
        np.packbits(indicators, axis=0).T, axis=0, return_index=True, return_counts=True
    )
    intercept, weights = fit_lasso_logistic(
        indicators[1:, unique_idx].T, labels[unique_idx], counts, penalty
    )
    selected_rules = {
        rule: weight
        for rule, weight in zip(rules, weights.tolist(), strict=True)
        if weight
    }
    return RuleEnsemble(tuple(names), intercept, selected_rules)


def _evaluate_rule(
    rule: Rule, features: Sequence[Column] | np.ndarray
) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum ``terms`` pairwise so the expression tree stays shallow even with many rules."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _generate_boosted_rules(
    features: np.ndarray, labels: np.ndarray, num_trees: int, max_depth: int
) -> list[Rule]:
    """Return the distinct node paths of boosted trees, each fitted to the current residuals on a subsample."""
    rng = np.random.default_rng(0)
    margins, rules = np.zeros(len(labels)), set()
    sample_size = int(min(0.7 * len(labels), 100 + 20 * np.sqrt(len(labels))))
    for _ in range(num_trees):
        residuals = labels - sigmoid(margins)
        rows = rng.choice(len(labels), sample_size, replace=False)
        for path, correction in _grow_tree(
            features, residuals, rows, (), max_depth, rng
        ):
            rules.add(tuple(sorted(path)))
            margins[_evaluate_rule(path, features)] += _LEARNING_RATE * correction
        margins += _LEARNING_RATE * residuals.sum() / max(len(residuals), 1)
    return sorted(rules)


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    rows: np.ndarray,
    path: Rule,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[tuple[Rule, float]]:
    """Yield the path of each node below ``path``, with its mean residual minus its parent's."""
    if len(path) == max_depth or len(rows) < 2 * _MIN_LEAF:
        return
    feature_ids = rng.choice(len(features), max(1, len(features) // 3), replace=False)
    values = features[np.ix_(feature_ids, rows)]
    order = values.argsort(axis=1)
    values = np.take_along_axis(values, order, axis=1)
    centred = residuals[rows] - residuals[rows].mean()
    left_sizes = np.arange(1, len(rows))
    valid_splits = (values[:, 1:] > values[:, :-1]) & (
        np.minimum(left_sizes, left_sizes[::-1]) >= _MIN_LEAF
    )
    gains = (
        valid_splits
        * centred[order].cumsum(axis=1)[:, :-1] ** 2
        / (left_sizes * left_sizes[::-1])
    )
    best, split = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best, split] < 1e-9:
        return
    for above in (False, True):
        condition = RuleCondition(
            int(feature_ids[best]), above, float(values[best, split : split + 2].mean())
        )
        child_mask = condition.holds(features)[rows]
        yield (*path, condition), centred[child_mask].mean()
        yield from _grow_tree(
            features, residuals, rows[child_mask], (*path, condition), max_depth, rng
        )
