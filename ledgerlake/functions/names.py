"""File and column naming rules of the landing area."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes removed from a landing file's base name to get its table, tried in
# this order; only the first that matches is removed.
TABLE_SUFFIXES = ["_dataset.csv", "_dataset.zip", ".csv", ".zip"]

# Extensions (case-sensitive) of the files ingestion considers.
LOADABLE_EXTENSIONS = [".csv", ".zip"]


def base_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def table_from_file_name(name: Column | str) -> Column:
    """Target table of a landing file: its base name minus the first matching
    suffix of ``TABLE_SUFFIXES``; case, spaces and other text stay.
    """
    name = F.col(name) if isinstance(name, str) else name
    result = None
    for suffix in TABLE_SUFFIXES:
        stripped = F.substring(name, F.lit(1), F.length(name) - F.lit(len(suffix)))
        branch = (name.endswith(suffix), stripped)
        result = F.when(*branch) if result is None else result.when(*branch)
    return result.otherwise(name)


def clean_column_name_expr(name: Column | str) -> Column:
    """Column name a raw table uses for a CSV header.

    Lower case, without the word 'dataset' and outer '_'. Deleting the word can
    rebuild it from the letters around it, so it is deleted twice.
    """
    name = F.col(name) if isinstance(name, str) else name
    once = F.replace(F.replace(F.lower(name), F.lit("dataset"), F.lit("")), F.lit("dataset"), F.lit(""))
    return F.regexp_replace(once, r"^_+|_+$", "")
