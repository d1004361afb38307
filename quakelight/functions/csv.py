"""Parsing for CSV files whose column layout varies by file, since Spark's CSV reader binds columns by position."""

from quakelight.functions.columns import text_literal

# Field values treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches a comma and the following field: either quoted (with inner quotes doubled) or unquoted with no commas.
_FIELD_PATTERN = r',(?: *+"((?:[^"]++|"")*+)" *+(?=,|\z)|([^,]*+))'


def split_lines(text: str) -> str:
    """Split file contents into lines, stripping the byte order mark and line endings."""
    body = f"IF(startswith({text}, '{BYTE_ORDER_MARK}'), substring({text}, 2), {text})"
    return rf"split(replace({body}, '\r\n', '\n'), '\n')"


def split_fields(line: str) -> str:
    """Split a line into unquoted fields. For performance, the regex only runs on lines that contain a quote."""
    newline_delimited = (
        f"regexp_replace(concat(',', {line}), r'{_FIELD_PATTERN}', '\\n$1$2')"
    )
    quote_aware_split = (
        f"""split(replace(substring({newline_delimited}, 2), '""', '"'), '\\n')"""
    )
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def clean_field(field: str) -> str:
    """Trim a field and convert missing-value tokens to null."""
    return f"IF(trim({field}) IN ({', '.join(map(text_literal, MISSING_TOKENS))}), NULL, trim({field}))"
