"""Ordered validation rules."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, explode, lit, when


def first_matching_rule(*rules: tuple[Column, Column | str]) -> Column:
    """Return the outcome of the first matching ``(condition, outcome)`` rule, or null if none."""
    (condition, outcome), *remaining_rules = rules
    result = when(condition, outcome)
    for condition, outcome in remaining_rules:
        result = result.when(condition, outcome)
    return result


def explode_matching_rules(rules: dict[str, Column]) -> Column:
    """Emit one row per matching rule, containing the rule's name."""
    rule_names = [when(condition, name) for name, condition in rules.items()]
    return explode(array_compact(array(*rule_names)))


def is_null_or_empty(text: Column) -> Column:
    """Check whether a field is null or empty. Whitespace counts as non-empty."""
    return text.isNull() | (text == "")


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))
