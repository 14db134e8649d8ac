"""Normalisation and matching of free text."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    upper,
    when,
)

from prizeledger.functions.columns import ColumnOrName, column

# Leading and trailing Unicode whitespace, matching the behaviour of Python's str.strip.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|(?<![\s\x1c-\x1f])[\s\x1c-\x1f]++\z"


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return when(column(text) != "", column(text))


def normalize_name(name: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace and convert to lower case."""
    return lower(regexp_replace(name, _OUTER_WHITESPACE_PATTERN, ""))


def first_matching_token(text: ColumnOrName, tokens: Sequence[str]) -> Column:
    """Return the first token, in list order, that is a case-insensitive substring of the text."""
    upper_text = upper(text)
    matches = [when(upper_text.contains(token.upper()), token) for token in tokens]
    return coalesce(*matches, lit(None).cast("string"))


def fold_case_and_accents(text: ColumnOrName) -> Column:
    """Apply NFD normalisation, strip combining marks and convert to lower case.

    Spark has no Unicode normalisation, and its accent-insensitive collations also conflate kana,
    character widths and space variants. Decomposition therefore runs in a pandas UDF, so apply
    this to distinct names only.
    """

    @pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: unicodedata.normalize("NFD", value), na_action="ignore"
        )

    return lower(regexp_replace(decompose(text), r"\p{M}", ""))
