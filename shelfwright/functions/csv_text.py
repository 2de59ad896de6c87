"""Parse CSV lines with an unknown number of fields, which ``from_csv`` does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.text import replace

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def _unquote(field: Column) -> Column:
    pattern = rf"(?s){_QUOTED_FIELD_PATTERN}(.*)"
    quoted_content = replace(F.regexp_extract(field, pattern, 1), '""', '"')
    unquoted = F.concat(quoted_content, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into untrimmed fields; an unclosed quote extends to the end of the line."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)"), 1
    )
    return F.transform(fields, _unquote)
