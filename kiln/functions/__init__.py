"""Column expressions: every function takes and returns a ``Column`` built from native Spark functions."""

from kiln.functions.casts import epoch_to_timestamp, flag_true, lenient_cast, strict_cast, strict_date
from kiln.functions.dates import parse_date_text
from kiln.functions.durations import parse_duration_minutes
from kiln.functions.money import parse_money, prepare_money_text
from kiln.functions.text import as_string_array, extract_title_id, join_list_text

__all__ = [
    "as_string_array",
    "epoch_to_timestamp",
    "extract_title_id",
    "flag_true",
    "join_list_text",
    "lenient_cast",
    "parse_date_text",
    "parse_duration_minutes",
    "parse_money",
    "prepare_money_text",
    "strict_cast",
    "strict_date",
]
