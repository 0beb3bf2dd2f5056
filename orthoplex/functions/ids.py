"""Sequence-id and group-line expressions.

A sequence id is ``<taxon id>|<local name>``. Hit tables must carry the taxon
as the digits before the first bar; group members are more loosely written, so
their taxon is the first run of digits followed by a bar and at least one more
character anywhere in the token (``sp90|x`` belongs to taxon 90).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX_PATTERN = r"^(\d+)\|"
_MEMBER_PATTERN = r"(\d+)\|."
_TOKEN_PATTERN = r"\S+"


def id_taxon_prefix(col: str | Column) -> Column:
    """The taxon written before the first bar of a hit's sequence id, or NULL.

    NULL when the id has no bar, or when anything other than digits precedes
    the first bar.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, _PREFIX_PATTERN, 1).try_cast("bigint")


def member_taxon(col: str | Column) -> Column:
    """The taxon of a group member token, or NULL for a malformed token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, _MEMBER_PATTERN, 1).try_cast("bigint")


def is_wellformed_member(col: str | Column) -> Column:
    """True when a member token contains digits, a bar and one more character."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(_MEMBER_PATTERN)


def split_tokens(col: str | Column) -> Column:
    """Split a line on runs of white space, ignoring leading and trailing runs."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(_TOKEN_PATTERN), 0)
