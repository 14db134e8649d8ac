"""Parsers from strings to typed values. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

from prizeledger.functions.columns import ColumnOrName
from prizeledger.functions.text import null_if_empty

# The first capture group of each pattern is the value to cast.
_DATE_PREFIX_PATTERN = r"\A((?!0000)\d{4}-\d{2}-\d{2})"
_INTEGER_PATTERN = r"\A([+-]?\d+)(?:\.0*)?\z"
_DECIMAL_PATTERN = r"\A([+-]?(?:\d+(?:\.\d*)?|\.\d+))\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse the first ten characters as a valid yyyy-MM-dd date, ignoring any trailing time."""
    return _extract_and_cast(text, _DATE_PREFIX_PATTERN, DateType())


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string as ``data_type``. Integers may be written '123.0'; decimals are rounded."""
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, IntegralType):
        return _extract_and_cast(text, _INTEGER_PATTERN, data_type)
    if isinstance(data_type, DecimalType):
        return _extract_and_cast(text, _DECIMAL_PATTERN, data_type)
    return null_if_empty(text)


def _extract_and_cast(text: ColumnOrName, pattern: str, data_type: DataType) -> Column:
    return regexp_extract(text, pattern, 1).try_cast(data_type)
