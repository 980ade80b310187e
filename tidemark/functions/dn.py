"""Directory distinguished names (DNs) such as ``CN=Doe\\, Jo,OU=IT,DC=x``.

A comma preceded by a backslash is part of a value, not a separator, so the
parent of ``CN=Doe\\, Jo,OU=IT,DC=x`` is ``OU=IT,DC=x``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text before the first comma that no backslash precedes, and the rest.
PARENT_PATTERN = r"(?s)^(|.*?[^\\]),(.*)$"
# The value of the first component: after the first '=', up to such a comma.
FIRST_VALUE_UNTIL_COMMA = r"(?s)^[^=]*=(|.*?[^\\]),"
FIRST_VALUE_TO_END = r"(?s)^[^=]*=(.*)$"


def in_subtree(dn: Column, base_dn: str) -> Column:
    """True when the DN is the base DN or lies below it, ignoring case."""
    base = base_dn.lower()
    d = F.lower(dn)
    return (d == F.lit(base)) | d.endswith("," + base)


def has_value_ci(values: Column, value: str) -> Column:
    """True when a multi-valued attribute holds ``value``, ignoring case."""
    v = value.lower()
    return F.coalesce(F.exists(values, lambda x: F.lower(x) == F.lit(v)), F.lit(False))


def dn_parent(dn: Column) -> Column:
    """The DN after its first unescaped comma, trailing spaces removed.

    A DN without such a comma is returned whole; NULL stays NULL.
    """
    rest = F.when(dn.rlike(PARENT_PATTERN), F.regexp_extract(dn, PARENT_PATTERN, 2)).otherwise(dn)
    return F.rtrim(rest)


def dn_first_value(dn: Column) -> Column:
    """The first component's value: text after the first '=' up to the next
    unescaped comma, or to the end.  NULL when there is no '='."""
    return F.when(dn.rlike(FIRST_VALUE_UNTIL_COMMA), F.regexp_extract(dn, FIRST_VALUE_UNTIL_COMMA, 1)).when(
        dn.rlike(FIRST_VALUE_TO_END), F.regexp_extract(dn, FIRST_VALUE_TO_END, 1)
    )
