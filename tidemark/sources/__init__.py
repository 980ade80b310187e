"""Reading snapshot tables with fixed schemas, and publishing job outputs."""

from tidemark.sources.catalog import SCHEMAS, read_table, stream_table
from tidemark.sources.sinks import Publisher, checkpoint_root, output_root

__all__ = ["SCHEMAS", "Publisher", "checkpoint_root", "output_root", "read_table", "stream_table"]
