"""Severity levels compared by rank instead of alphabetically."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# RFC 5424 severity names, lowest first; a level's rank is its position (1-8).
STANDARD_LEVELS = ("DEBUG", "INFO", "NOTICE", "WARNING", "ERROR", "CRITICAL", "ALERT", "EMERGENCY")

WARNING_RANK = 4
ERROR_RANK = 5

# White space as Python's str.isspace() defines it; severities are matched
# after removing it at both ends.
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(severity) -> Column:
    """Severity trimmed of white space and upper-cased."""
    return F.upper(F.btrim(_col(severity), F.lit(WHITESPACE)))


def severity_rank(severity) -> Column:
    """Integer rank 1-8 of a severity; NULL and unknown names rank 0."""
    f = folded(severity)
    branches = None
    for rank, name in enumerate(STANDARD_LEVELS, start=1):
        branches = F.when(f == name, rank) if branches is None else branches.when(f == name, rank)
    expr = branches.otherwise(0)
    return expr.cast("int")


def is_error(severity) -> Column:
    """True for ERROR and above, false otherwise (NULL included)."""
    return severity_rank(severity) >= ERROR_RANK


def standard_level(severity) -> Column:
    """The standard level name a severity folds to, or NULL."""
    f = folded(severity)
    return F.when(f.isin(*STANDARD_LEVELS), f)
