"""Helpers for running vectorised code in Spark tasks on Arrow batches of bounded size."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prizeledger.llm.arrays import chunk_by_weight, find_run_offsets
from prizeledger.session import is_local

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence]

_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns, casting them to ``schema``.

    A task holds several off-heap copies of each batch while transferring it to and from Python, so
    the session's batch size limit is set to ``BATCH_BYTES`` unless it is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_with_schema(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
            # Arrow's pool retains freed memory, which NumPy's separate allocator can't reuse.
            pa.default_memory_pool().release_unused()

    if is_local(df.sparkSession):
        # Local workers don't inherit sys.path. A cluster gets the package from --py-files.
        environment = df.sparkSession.sparkContext.environment
        paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), _IMPORT_ROOT]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    return df.mapInArrow(apply_with_schema, schema)


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df`` with the columns in ``columns_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def split_text_batches(batches: Batches, max_bytes: int = 2**20) -> Batches:
    """Split batches into slices with roughly ``max_bytes`` in their ``text`` column."""
    for batch in batches:
        for start, end in chunk_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[start:end]


def map_text_column(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    columns_ddl: str,
    max_bytes: int = 2**20,
) -> DataFrame:
    """Replace the non-null ``text`` column with the output of ``func``, typed by ``columns_ddl``."""

    def replace_text(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches, max_bytes):
            yield [*batch.drop_columns("text").columns, *func(batch["text"])]

    return map_arrow_batches(
        df, replace_text, extend_schema(df.drop("text"), columns_ddl)
    )


def split_batches_by_key(batches: Batches, *keys: str) -> Batches:
    """Split batches wherever a numeric key changes. A run spanning batches yields several slices."""
    for batch in batches:
        for start, end in pairwise(
            find_run_offsets(*[batch[key].to_numpy() for key in keys]).tolist()
        ):
            yield batch[start:end]


def align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Rebatch sorted input so that no group spans batches. Group sizes must be bounded."""
    buffered = []
    for batch in batches:
        last_group_start = int(find_run_offsets(batch[key].to_numpy())[-2])
        if last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def probe_shards(
    build_df: DataFrame,
    probe_df: DataFrame,
    probe_func: Callable[[pa.RecordBatch, Batches], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``probe_func(build_batch, probe_batches)`` for each ``shard`` present in both inputs.

    Unlike a cogroup, this buffers only the build side of a shard in memory. The probe side is
    streamed, so it can be arbitrarily large.
    """

    def process_shards(batches: Batches) -> Iterator[Columns]:
        for _, slices in groupby(
            split_batches_by_key(batches, "shard", "side"),
            lambda batch: batch["shard"][0],
        ):
            build_batches = []
            for batch in slices:
                if batch["side"][0].as_py() == 0:
                    build_batches.append(batch)
                elif build_batches:
                    yield from probe_func(
                        pa.concat_batches(build_batches), chain([batch], slices)
                    )

    combined_df = build_df.withColumn("side", lit(0)).unionByName(
        probe_df.withColumn("side", lit(1)), allowMissingColumns=True
    )
    sorted_df = combined_df.repartition("shard").sortWithinPartitions("shard", "side")
    return map_arrow_batches(sorted_df, process_shards, schema)
