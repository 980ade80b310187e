"""Normalised text keys used to match records across systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(c: Column) -> Column:
    """Lower-case text with trailing U+0020 spaces removed.

    This is how account and login names compare: case and trailing blanks
    never matter, other white space does.
    """
    return F.lower(F.rtrim(c))


def space_key(c: Column) -> Column:
    """Lower-case text with every U+0020 space removed; NULL when nothing is left.

    Tabs, no-break spaces and all other characters stay, so only plain spaces
    and case are forgiven.  An empty key matches nothing.
    """
    k = F.lower(F.translate(c, " ", ""))
    return F.when(k != "", k)


# Everything after the first backslash of a DOMAIN\name login.
_AFTER_BACKSLASH = r"(?s)^[^\\]*\\(.*)$"


def after_first_backslash(c: Column) -> Column:
    """Text after the first backslash of a DOMAIN\\name login; NULL without one."""
    return F.when(F.instr(c, "\\") > 0, F.regexp_extract(c, _AFTER_BACKSLASH, 1))
