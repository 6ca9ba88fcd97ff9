"""Readers for the raw sources and writers for the target tables."""

from kiln.sources.csv import read_csv_by_header
from kiln.sources.records import parse_records, read_json_array, read_json_lines
from kiln.sources.tables import read_catalogue, read_ratings, read_table, read_wiki_records

__all__ = [
    "parse_records",
    "read_catalogue",
    "read_csv_by_header",
    "read_json_array",
    "read_json_lines",
    "read_ratings",
    "read_table",
    "read_wiki_records",
]
