"""Writers of the report file."""

from slipwise.sinks.text import promote, publish, read_lines, stage, write_lines

__all__ = ["promote", "publish", "read_lines", "stage", "write_lines"]
