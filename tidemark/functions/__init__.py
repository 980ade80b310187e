"""Column expressions shared by the jobs: text keys, directory names, codecs."""

from tidemark.functions.codec import row_hashes, sid_hex, ticks_to_timestamp, utc_month
from tidemark.functions.dn import dn_first_value, dn_parent, has_value_ci, in_subtree
from tidemark.functions.text import name_key, after_first_backslash, space_key

__all__ = [
    "after_first_backslash",
    "dn_first_value",
    "dn_parent",
    "has_value_ci",
    "in_subtree",
    "name_key",
    "row_hashes",
    "sid_hex",
    "space_key",
    "ticks_to_timestamp",
    "utc_month",
]
