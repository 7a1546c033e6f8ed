"""Column expressions shared by the jobs; all run inside the JVM."""
from ledgerlake.functions.money import to_cents
from ledgerlake.functions.names import base_name, table_from_file_name
from ledgerlake.functions.timestamps import parse_timestamp_text, timestamp_text_is_invalid, whole_days

__all__ = [
    "base_name",
    "parse_timestamp_text",
    "table_from_file_name",
    "timestamp_text_is_invalid",
    "to_cents",
    "whole_days",
]
