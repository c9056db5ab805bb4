"""Splitting of one comma-separated text line into fields.

A field is either a run of characters without commas, or a double-quoted
string in which a doubled quote stands for one quote. The split runs as a
single ``regexp_extract_all`` per line, so it stays inside whole-stage code
generation and handles any number of fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading comma is prepended to the line; every field then starts at a comma.
# Possessive repeats keep the match from recursing on long quoted fields.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def split_csv_line(line: Column) -> Column:
    """array<string> of raw fields, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip surrounding quotes and undouble inner quotes of a quoted field."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(
        quoted,
        F.regexp_replace(F.regexp_replace(field, r'^"|"$', ""), '""', '"'),
    ).otherwise(field)


def csv_fields(line: Column) -> Column:
    """array<string> of unquoted fields of a line."""
    return F.transform(split_csv_line(line), unquote)
