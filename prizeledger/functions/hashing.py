"""Hashes that replace wide values in equality comparisons."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    isnull,
    lit,
    when,
    xxhash64,
)


def digest(*cols: str, seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain ``xxhash64``, encodes null positions.

    Suitable for comparing a few values. Use ``row_hash_128`` to avoid collisions across a table.
    """
    return xxhash64(lit(seed), *cols, *map(isnull, cols))


def row_hash_128(*cols: str) -> list[Column]:
    """Return two independent 64-bit hashes. Collisions are negligible even in trillions of rows."""
    return [digest(*cols, seed=seed) for seed in (1, 2)]


def set_hash_128(*cols: str) -> Column:
    """Aggregate: return a 128-bit hash of a set of distinct rows, ignoring rows with any null."""
    has_no_nulls = ~array_contains(array(*map(isnull, cols)), True)
    return array(
        *[bit_xor(when(has_no_nulls, hash_col)) for hash_col in row_hash_128(*cols)]
    )
