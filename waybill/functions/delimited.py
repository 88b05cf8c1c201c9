"""Parse CSV text stored in a column rather than read from a path.

Spark's CSV reader maps columns by position, requires the same header in all files and rewrites line
endings inside quotes. Column order varies between exports and their text must be preserved exactly,
so they are parsed with regexes. All quantifiers are possessive, so matching takes linear time and
long fields do not overflow the stack.
"""

from __future__ import annotations

from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    translate,
    upper,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
# A quote is special only at the start of a field, and a carriage return only before a line feed.
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_LINE_END = r"(?:\r?\n|\z)"
_RECORD = (
    rf'(?:\A\x{{FEFF}})?+(?:\r?\n)*+([^"\r\n]*+(?={_LINE_END})|{_FIELD}(?:,{_FIELD})*+)'
)
# Matches everything up to an unquoted line feed or an unterminated quote.
_WITHIN_RECORD = rf'(?:[^"\n]++|(?<![^,\n]){_QUOTED}|(?<=[^,\n])")*+'
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"
_NON_ASCII_CASED = r"[^\p{ASCII}\p{Lo}]"

# Placeholder strings that export tools write for missing values.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def records(text: Column) -> Column:
    """Split CSV text into records, dropping the byte order mark, line endings and empty lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD), 1), "")


def pages(text: Column, size: int) -> Column:
    """Split CSV text into chunks of `size` records; the last chunk may have fewer."""
    return regexp_extract_all(text, lit(f"(?:{_RECORD}){{1,{size}}}+"), 0)


def ends_in_quotes(text: Column) -> Column:
    """Check whether the text ends inside an unterminated quoted field."""
    return text.rlike(rf'\A(?:{_WITHIN_RECORD}\n)*+{_WITHIN_RECORD}"')


def closes_first_quote(text: Column) -> Column:
    """Check whether the text starts with a quoted field that has a closing quote."""
    return text.rlike(rf"\A{_QUOTED}")


def first_record_byte_length(text: Column) -> Column:
    """Count the bytes up to and including the first unquoted line feed; 0 if there is none."""
    return octet_length(regexp_extract(text, rf"\A{_WITHIN_RECORD}\n", 0))


def first_record(text: Column) -> Column:
    """Return the first record, or an empty string if there is none."""
    return regexp_extract(text, _RECORD, 1)


def has_second_line(text: Column) -> Column:
    """Check whether the second line exists and is not blank."""
    return text.rlike(rf"\A[^\n]*+\n[{_WHITE_SPACE}&&[^\n]]*+[^\n]")


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    field_pattern = lit(f"((?:{_QUOTED})?+[^,]*+),")
    quote_aware_fields = regexp_extract_all(concat(record, lit(",")), field_pattern, 1)
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def normalized_name(header: Column) -> Column:
    """The standard column name of a header: 'Freight Cost (JPY)' gives 'FREIGHT_COST_JPY'."""
    stripped = regexp_replace(header, rf"\A{_WHITE_SPACE}+|{_WHITE_SPACE}+\z", "")
    # The first call to `upper` takes seconds on each executor, so use `translate` for ASCII.
    stripped = when(stripped.rlike(_NON_ASCII_CASED), upper(stripped)).otherwise(
        stripped
    )
    return translate(stripped, f"{ascii_lowercase} ()", f"{ascii_uppercase}_")


@cache
def _null_token_literals() -> tuple[Column, ...]:
    return tuple(map(lit, ("", *NULL_TOKENS)))


def null_if_missing(value: Column) -> Column:
    """Replace empty strings and `NULL_TOKENS` with null, leaving other values unchanged."""
    return when(~value.isin(*_null_token_literals()), value)
