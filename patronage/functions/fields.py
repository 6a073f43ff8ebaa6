"""Validation and parsing of exported string fields, which may be missing, valid or malformed.

These functions take the name of a string column and either check its values or convert them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, substring, trim, when

# Null markers written by spreadsheets, databases and DataFrame libraries. Matched exactly, without trimming.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ID_PATTERN = "[0-9]{1,18}"
_AMOUNT_PATTERN = r"[+-]?[0-9]{1,16}(?:\.[0-9]{1,2})?"
_TIMESTAMP_PATTERN = (
    _YEAR_PATTERN
    + "-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)

# Date formats that fail validation but can be parsed unambiguously, mapped to their regex patterns.
OTHER_DATE_FORMATS = {
    "MM/DD/YYYY": "[0-9]{2}/[0-9]{2}/" + _YEAR_PATTERN,
    "DD.MM.YYYY": r"[0-9]{2}\.[0-9]{2}\." + _YEAR_PATTERN,
    "YYYY/MM/DD": _YEAR_PATTERN + "/[0-9]{2}/[0-9]{2}",
}


def is_missing(name: str) -> Column:
    """Return true if the value is null or in ``MISSING_TOKENS``. The result is never null."""
    return expr(
        f"{_quote_identifier(name)} IS NULL OR string({_quote_identifier(name)}) IN {MISSING_TOKENS}"
    )


def null_if_missing(name: str) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return when(~is_missing(name), col(_quote_identifier(name)))


def _quote_identifier(name: str) -> str:
    """Quote a column name, since names from file headers may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def _matches_pattern(name: str, pattern: str) -> Column:
    return col(name).rlike(rf"\A *{pattern} *\z")


def _cast_if_valid(name: str, pattern: str, data_type: str) -> Column:
    # A cast alone is too permissive: it accepts "1e3", "2025-3" and "12.345".
    return when(_matches_pattern(name, pattern), trim(name).try_cast(data_type))


def parse_id(name: str) -> Column:
    """Parse an id of up to 18 digits as a bigint, so ``007`` equals ``7`` and sorts before ``10``; null if invalid."""
    return _cast_if_valid(name, _ID_PATTERN, "bigint")


def parse_amount(name: str) -> Column:
    """Parse a signed amount with up to two decimal places; null if invalid."""
    return _cast_if_valid(name, _AMOUNT_PATTERN, "decimal(18,2)")


def parse_timestamp(name: str) -> Column:
    """Parse ``YYYY-MM-DD``, optionally followed by a space or ``T`` and ``HH:MM:SS``; null if invalid."""
    return _cast_if_valid(name, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_other_date(name: str, date_format: str) -> Column:
    """Parse a date in ``date_format``, which must be one of ``OTHER_DATE_FORMATS``; null if invalid."""
    parts = [
        substring(trim(name), date_format.index(part) + 1, len(part))
        for part in ("YYYY", "MM", "DD")
    ]
    return when(
        _matches_pattern(name, OTHER_DATE_FORMATS[date_format]),
        concat_ws("-", *parts).try_cast("date"),
    )


# The parser for each required column.
FIELD_PARSERS = {
    "customer_id": parse_id,
    "order_id": parse_id,
    "order_date": parse_timestamp,
    "order_value": parse_amount,
    "order_status": null_if_missing,
}


def parse_required_fields(text_ids: bool = False) -> dict[str, Column]:
    """Return a parsing expression for each required column. Missing and malformed values become null.

    With ``text_ids``, ids are kept as strings to support non-numeric ids such as ``C-412``.
    """
    parsers = FIELD_PARSERS | (
        {"customer_id": null_if_missing, "order_id": null_if_missing}
        if text_ids
        else {}
    )
    return {name: parse(name) for name, parse in parsers.items()}
