"""Linear scoring with fixed weights, and rule-based classification."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmith.functions.values import finite_or_zero


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + F.exp(-logit))


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow for large values."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


LINKS = {
    "identity": lambda score: score,
    "sigmoid": sigmoid,
    "sign": lambda score: F.when(score >= 0, 1).otherwise(-1),
}


def linear_score(
    weights: Mapping[str, float], intercept: float = 0.0, link: str = "identity"
) -> Column:
    """Apply one of `LINKS` to a weighted column sum plus intercept. Missing values count as 0."""
    terms = (finite_or_zero(name) * float(weight) for name, weight in weights.items())
    return LINKS[link](sum(terms, F.lit(0.0)) + float(intercept))


@dataclass(frozen=True, eq=False)
class Rule:
    """A decision tree node: a condition with a label or a nested rule on each branch."""

    condition: Column
    then: "Rule | str"
    otherwise: "Rule | str"


def rule_classifier(rule: Rule | str) -> Column:
    """Return the label assigned by a rule tree. A null condition takes the `otherwise` branch."""
    if not isinstance(rule, Rule):
        return F.lit(rule)
    when_expr = F.when(rule.condition, rule_classifier(rule.then))
    return when_expr.otherwise(rule_classifier(rule.otherwise))
