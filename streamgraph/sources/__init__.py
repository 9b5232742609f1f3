"""Readers: Parquet tables, feed lines, CSV event files and edge-list files."""
from streamgraph.sources.event_csv import csv_file_lines, event_csv_rejects, read_event_csv
from streamgraph.sources.lines import line_rejects, parse_bit_lines, parse_item_lines
from streamgraph.sources.tables import read_table, table_path

__all__ = [
    "csv_file_lines",
    "event_csv_rejects",
    "line_rejects",
    "parse_bit_lines",
    "parse_item_lines",
    "read_event_csv",
    "read_table",
    "table_path",
]
