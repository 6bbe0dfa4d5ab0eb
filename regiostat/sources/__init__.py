"""Readers of the raw inputs and the CSV sink."""

from regiostat.sources.csv_files import csv_scan, csv_scan_preamble, csv_sink, text_lines
from regiostat.sources.literal import conform_schema, literal_table
from regiostat.sources.registry import csv_fields, parse_registry
from regiostat.sources.tables import RawInputs, read_table

__all__ = [
    "RawInputs",
    "conform_schema",
    "csv_fields",
    "csv_scan",
    "csv_scan_preamble",
    "csv_sink",
    "literal_table",
    "parse_registry",
    "read_table",
    "text_lines",
]
