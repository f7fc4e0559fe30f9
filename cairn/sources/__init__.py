"""Readers and writers."""

from cairn.sources.files import (
    read_corpus,
    read_csv,
    read_delimited,
    read_table,
    write_corpus,
    write_table,
)
from cairn.sources.lines import classify_lines, parse_fields

__all__ = [
    "classify_lines",
    "parse_fields",
    "read_corpus",
    "read_csv",
    "read_delimited",
    "read_table",
    "write_corpus",
    "write_table",
]
