"""Search term matching with SQL ``LIKE`` semantics.

A name matches a term if it matches ``%term%`` after both are lowercased. ``%`` matches any
sequence of characters and ``_`` matches exactly one; a backslash escapes the next character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    transform,
    when,
)

# Matches a wildcard or escape character. A term with neither is a literal substring.
SPECIAL_CHARACTER = r"[%_\\]"


def _to_prefix_pattern(term: Column) -> Column:
    return concat(lower(term), lit("%"))


def is_literal_term(term: Column) -> Column:
    """Check whether the term contains no wildcards or escapes."""
    return ~term.rlike(SPECIAL_CHARACTER)


def term_regex(term: Column) -> Column:
    """Convert the term to a regular expression for matching lowercased names.

    Each segment between ``%`` wildcards becomes an atomic group that commits to its first match,
    which prevents catastrophic backtracking on terms with many wildcards.
    """

    def token_to_regex(token: Column) -> Column:
        literal = regexp_replace(right(token, lit(1)), r"(\p{Punct})", r"\\$1")
        return (
            when(token.startswith("%"), ")(?>.*?")
            .when(token == "_", ".")
            .otherwise(literal)
        )

    tokens = regexp_extract_all(_to_prefix_pattern(term), lit(r"(?s)\\.|%+|."), 0)
    body = array_join(transform(tokens, token_to_regex), "")
    return concat(lit(r"(?s)\A(?>.*?"), body, lit(r"\z)"))


def literal_segments(term: Column) -> Column:
    """Extract the literal segments between wildcards. A matching name contains all of them."""
    segments = regexp_extract_all(
        _to_prefix_pattern(term), lit(r"(?s)(?:[^%_\\]++|\\.)++"), 0
    )
    return transform(
        segments, lambda segment: regexp_replace(segment, r"(?s)\\(.)", "$1")
    )


def min_match_length(term: Column) -> Column:
    """Return the minimum name length that a wildcard-only term matches, or null for other terms."""
    return when(term.rlike(r"\A[%_]*\z"), length(replace(term, lit("%"))))
