"""Feature and train/test split helpers shared by the models."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, when

SEED = 7


def feature_vector(values: Iterable[Column]) -> Column:
    """Assemble the values into a dense vector, replacing nulls with 0."""
    return array_to_vector(
        array(*[coalesce(v.cast("double"), lit(0.0)) for v in values])
    )


def holdout_split() -> Column:
    """Return 'test' for tournament ids divisible by 5, else 'train'. Stable as the data grows."""
    return when(col("tournament_id") % 5 == 0, "test").otherwise("train")
