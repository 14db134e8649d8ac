"""Read and write standard CSV: commas, optional double quotes, inner quotes doubled, UTF-8.

Loading starts from a *lines* DataFrame with columns ``line_id`` (load order), ``file_name``,
``line_no`` (1 is the header) and ``line_text`` (one record). Lines come from files (``read_lines``
or ``read_records``), an archive table, or a bundle (``write_bundle`` and ``read_bundle``).
``parse_csv_lines`` then parses them into fields.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    first,
    from_csv,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    split,
    struct,
    substring_index,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StructField, StructType

from prizeledger.functions.parsing import parse_as
from prizeledger.schemas import ID, TEXT
from prizeledger.sources.folders import reserve_output_path
from prizeledger.sources.tables import broadcast_if_small, checkpoint_to_storage

# By default, Spark escapes with backslashes and trims whitespace when writing.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}

# Multiline CSV files are not splittable (one task reads each), so cap the size of part files.
_RECORDS_PER_PART = 1_000_000

# A quoted field that spans more lines than this is treated as unterminated.
_MAX_RECORD_LINES = 1_000

# Patterns for a complete record and for a line that ends inside a quoted field.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\r?\z"
_OPENING_LINE = rf'\A(?:{_FIELD},)*+"{_QUOTED}\z'

# Matches the header of an exported staging table, whose first column is the load order.
_NUMBERED_HEADER = r'\A\x{FEFF}?"?row_seq"?,'

# At the default split size, this many splits cover 250 TB of text and take 300 MB to broadcast.
_MAX_BROADCAST_SPLITS = 2_000_000

# Percent-encoding that keeps a bundled record on one physical line.
_LINE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def write_csv(df: DataFrame, folder: str, name: str, prefix: str = "") -> str:
    """Overwrite ``<folder>/<prefix><name>.csv``, a folder of part files that each have a header.

    Nulls and empty strings are both written as empty fields. Returns the output path.
    """
    path = reserve_output_path(df.sparkSession, folder, f"{prefix}{name}.csv")
    writer = df.write.options(**_DIALECT, maxRecordsPerFile=_RECORDS_PER_PART)
    writer.csv(path, mode="overwrite", header=True, lineSep="\n")
    return path


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read well-formed CSV files by column position. Quoted fields may contain line breaks."""
    reader = spark.read.options(**_DIALECT)
    raw_df = reader.csv(
        path, _to_string_schema(schema), header=True, multiLine=True, lineSep="\n"
    )
    return raw_df.select(struct("*").alias("fields")).select(cast_fields(schema))


def parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into string ``fields`` and add ``row_seq``, ``is_data`` and ``is_malformed``.

    Missing fields are null and extra fields are ignored. ``is_data`` is false for headers and empty
    lines. A line with an odd number of quotes is malformed: it was truncated inside a quoted field.
    ``row_seq`` (load order) is the ``line_id``, unless the file ``is_numbered``. In that case it is
    read from the first field, and the line is malformed if that field is not a valid number.
    """
    is_numbered = col("is_numbered") if "is_numbered" in lines.columns else lit(False)
    parsed_seq = parse_as(btrim(substring_index("line_text", ",", 1), lit('"')), ID)
    text_without_seq = regexp_replace("line_text", r"\A[^,]*,?", "")
    record = when(is_numbered, text_without_seq).otherwise(col("line_text"))
    return lines.withColumns(
        {
            "fields": from_csv(
                record, _to_string_schema(schema).simpleString(), _DIALECT
            ),
            "row_seq": when(is_numbered, parsed_seq).otherwise(col("line_id")),
            "is_data": (col("line_no") != 1) & (col("line_text") != ""),
            "is_malformed": _has_odd_quotes() | (is_numbered & parsed_seq.isNull()),
        }
    )


def cast_fields(schema: StructType) -> list[Column]:
    """Cast the ``fields`` struct to typed columns. Empty and unparseable values become null."""
    return [
        parse_as(f"fields.{field.name}", field.dataType).alias(field.name)
        for field in schema
    ]


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all CSV files under a folder, numbered by file path and position.

    Each line is treated as one record, regardless of quoting. Large files are read in parallel.
    """
    return _add_line_numbers(_read_text(spark, folder))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_lines``, but allow line breaks in quoted fields. Records end with LF or CRLF.

    Lines are merged only if they form a well-formed record, so an unterminated quote does not
    consume the following lines: its line stays separate and is malformed. Only the few lines with
    an odd number of quotes are sorted, and only the lines they enclose are shuffled.
    """
    lines = _add_line_numbers(_read_text(spark, folder, line_end="\n"))
    multiline_records = checkpoint_to_storage(_find_multiline_records(lines))
    merged_line_ids = multiline_records.select(
        explode(sequence("line_id", "last_line")).alias("line_id")
    )
    records = lines.join(merged_line_ids, "line_id", "left_anti").unionByName(
        multiline_records.drop("last_line")
    )
    return records.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))


def write_bundle(lines: DataFrame, folder: str, suffixes: Sequence[str]) -> None:
    """Compact many small files into ``<folder>/csv_bundle``, partitioned by file name suffix.

    Each record is prefixed with its ``line_id``, ``line_no`` and ``file_name``, so the part files
    can be written and read in any order, without a shuffle.
    """
    matched_suffix = coalesce(
        *[when(col("file_name").endswith(suffix), suffix) for suffix in suffixes]
    )
    escaped_record = _replace_all(coalesce("line_text", lit("")), _LINE_ESCAPES)
    line = concat_ws(",", "line_id", "line_no", url_encode("file_name"), escaped_record)
    bundle_df = lines.select(matched_suffix.alias("file"), line).filter(
        col("file").isNotNull()
    )
    writer = bundle_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("file").text(
        reserve_output_path(lines.sparkSession, folder, "csv_bundle")
    )


def read_bundle(spark: SparkSession, folder: str, ending: str) -> DataFrame:
    """Read the lines that ``write_bundle`` wrote for the file name suffix ``ending``."""
    bundle_df = spark.read.text(f"{folder}/csv_bundle")
    matches_suffix = (
        col("file") == ending if "file" in bundle_df.columns else lit(False)
    )
    # explode() blocks predicate pushdown, which would repeat the split for each filtered field.
    split_df = bundle_df.filter(matches_suffix).select(
        explode(array(split("value", ",", 4))).alias("parts")
    )
    parts = col("parts")
    unescapes = [(escaped, plain) for plain, escaped in reversed(_LINE_ESCAPES)]
    return split_df.select(
        parts[0].cast("long").alias("line_id"),
        url_decode(parts[2]).alias("file_name"),
        parts[1].cast("long").alias("line_no"),
        _replace_all(parts[3], unescapes).alias("line_text"),
    )


def _read_text(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    reader = spark.read.options(pathGlobFilter="*.csv*", recursiveFileLookup=True)
    return reader.text(folder, lineSep=line_end)


def _has_odd_quotes() -> Column:
    quote_count = octet_length("line_text") - octet_length(
        replace("line_text", lit('"'))
    )
    return quote_count % 2 == 1


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return records spanning from a line that opens a quote to the ``last_line`` that closes it."""
    file_window = Window.partitionBy("file_name").orderBy("line_id")
    odd_quote_lines = lines.filter(_has_odd_quotes()).withColumn(
        "last_line", lead("line_id").over(file_window)
    )
    within_line_limit = col("last_line") - col("line_id") < _MAX_RECORD_LINES
    spans = odd_quote_lines.filter(
        col("line_text").rlike(_OPENING_LINE) & within_line_limit
    ).drop("line_text")
    span_lines = checkpoint_to_storage(
        spans.withColumn("part", explode(sequence("line_id", "last_line")))
    )
    sorted_lines = array_sort(collect_list(struct("part", "line_text")))
    records = (
        span_lines.join(lines.select(col("line_id").alias("part"), "line_text"), "part")
        .groupBy(spans.columns)
        .agg(array_join(sorted_lines["line_text"], "\n").alias("line_text"))
        .filter(col("line_text").rlike(_RECORD))
    )
    # A closing line can look like an opening line. In a chain of overlapping records, keep every
    # other record, starting with the first.
    starts_chain = ~lag("last_line").over(file_window).eqNullSafe(col("line_id"))
    return (
        records.withColumn("place", row_number().over(file_window))
        .withColumn("chain", when(starts_chain, col("place")))
        .withColumn("chain", F.max("chain").over(file_window))
        .filter((col("place") - col("chain")) % 2 == 0)
        .drop("place", "chain")
    )


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, TEXT) for name in schema.names])


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)


def _add_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add line numbers and a per-file ``is_numbered`` flag to a file scan without sorting its rows.

    A task reads its file splits sequentially, so each row's position within its split is known.
    Only the per-split aggregates are sorted, to compute each split's last line number. The scan is
    checkpointed because Spark splits the files differently when the number of executors changes.
    """
    split_keys = ["path", "split_start"]
    indexed_lines = checkpoint_to_storage(
        scan_df.select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("scan_id"),
            col("value").alias("line_text"),
        )
    )
    # The part files of a Spark output folder count as one file. Ordering by path length puts
    # part 100000 after part 99999.
    global_window = Window.orderBy("file_name", length("path"), *split_keys)
    path_window = Window.partitionBy("path").orderBy("split_start")
    numbered_header_id = F.min(
        when(col("line_text").rlike(_NUMBERED_HEADER), col("scan_id"))
    )
    split_offsets = (
        indexed_lines.groupBy(split_keys)
        .agg(
            F.max("scan_id").alias("last"),
            count("*").alias("lines"),
            numbered_header_id.eqNullSafe(F.min("scan_id")).alias("is_numbered"),
        )
        .withColumn("file_name", regexp_replace("path", r"(?<=\.csv)/part-[^/]*$", ""))
        .withColumn("last_id", F.sum("lines").over(global_window))
        .withColumn("last_no", F.sum("lines").over(path_window))
        .withColumn("is_numbered", first("is_numbered").over(path_window))
    )
    offset_from_end = col("last") - col("scan_id")
    return indexed_lines.join(
        broadcast_if_small(checkpoint_to_storage(split_offsets), _MAX_BROADCAST_SPLITS),
        split_keys,
    ).select(
        (col("last_id") - offset_from_end).alias("line_id"),
        "file_name",
        (col("last_no") - offset_from_end).alias("line_no"),
        "line_text",
        "is_numbered",
    )
