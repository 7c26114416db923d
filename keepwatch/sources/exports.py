"""Subscriber CSV exports, read as text so that each file is parsed against its own header.

*Export lines* are a DataFrame of ``file_id``, ``line_no`` and ``line``. Parsing is distributed:
no step collects a whole file into a single task.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepwatch import files
from keepwatch.errors import SourceNotFoundError
from keepwatch.functions.csv_text import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    split_fields,
    cast_field_sql,
)
from keepwatch.operators.extras import EXTRAS, free_names
from keepwatch.operators.joins import lookup
from keepwatch.operators.running import with_preceding_sum
from keepwatch.operators.screening import validate_batches
from keepwatch.runtime import materialize, materialize_with_stats
from keepwatch.schema import CLEAN_USER_COLUMNS, SUBSCRIBER_COLUMNS, SUBSCRIBER_TYPES

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_REQUIRED_COLUMNS_SQL = f"array({', '.join(repr(name) for name in SUBSCRIBER_COLUMNS)})"


def read_export_files(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read a CSV file or directory as export lines plus ``file_path``. ``file_id`` is a hash of that path.

    With ``multiline``, quoted fields may contain line breaks and each record becomes one export line. Leave it off
    for files with one record per line, so that an unbalanced quote corrupts only its own line.
    """
    if not files.exists(spark, path):
        raise SourceNotFoundError(f"The CSV export was not found at {path}")
    text_df = spark.read.text(
        str(path), lineSep="\n" if multiline else None, recursiveFileLookup=True
    )
    lines = assign_line_numbers(with_file_positions(text_df))
    return _merge_multiline_records(lines) if multiline else lines


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines spanned by a quoted field into one record, keeping files distributed across tasks.

    Only a line with an odd number of quotes opens or closes a span. Lines after an unclosed quote are not merged.
    """
    flagged = lines.withColumn(
        "odd", F.expr("""(length(line) - length(replace(line, '"'))) % 2""")
    )
    counted = materialize(with_preceding_sum(flagged, "odd", ["file_id"], ["line_no"]))
    is_multiline = F.expr("(odd = 1 OR before % 2 = 1) AND before div 2 < total div 2")
    merged = (
        counted.where(is_multiline)
        .groupBy("file_id", "file_path", F.expr("before div 2"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.expr("sort_array(collect_list(struct(line_no, line))) AS parts"),
        )
        .withColumn("line", F.array_join("parts.line", "\n"))
    )
    records_df = (
        counted.where(~is_multiline)
        .select(*lines.columns)
        .unionByName(merged.select(*lines.columns))
    )
    return records_df.withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def with_file_positions(text_df: DataFrame) -> DataFrame:
    """Add the source file path and block offset to each line of a batch or streaming text source."""
    return text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start AS block", "value"
    )


def assign_line_numbers(text_df: DataFrame) -> DataFrame:
    """Convert the output of ``with_file_positions`` to export lines. Rows must still be in read order.

    Large files are read in parallel blocks, so a line's number is its position within its block plus
    the line count of the file's preceding blocks.
    """
    lines = materialize(text_df.withColumn("seq", F.monotonically_increasing_id()))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets = (
        lines.groupBy("file_path", "block")
        .agg(F.count("*").alias("lines"), F.max("seq").alias("last_seq"))
        .select(
            "file_path", "block", (cumulative_lines - F.col("last_seq")).alias("shift")
        )
    )
    return lookup(
        lines, materialize_with_stats(offsets), ["file_path", "block"]
    ).selectExpr(
        "xxhash64(file_path) AS file_id",
        "seq + shift AS line_no",
        "value AS line",
        "file_path",
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with one row of header metadata per file.

    ``header_no`` is the number of the first non-empty line and ``names`` holds its fields (null if malformed).
    ``places`` holds the 1-based position of each subscriber column; ``missing`` lists the absent ones.
    """
    first_line = F.expr("min(IF(line != '', struct(line_no, line), NULL)) AS first")
    headers = (
        lines.groupBy("file_id")
        .agg(first_line)
        .withColumn(
            "header", F.regexp_replace("first.line", f"^{_BYTE_ORDER_MARK}", "")
        )
        .withColumn(
            "names",
            F.when(F.isnull("first"), F.array()).otherwise(split_fields("header")),
        )
    )
    return materialize(
        headers.selectExpr(
            "file_id",
            "first.line_no AS header_no",
            "names",
            f"transform({_REQUIRED_COLUMNS_SQL}, name -> int(array_position(names, name))) AS places",
            f"array_sort(array_except({_REQUIRED_COLUMNS_SQL}, names)) AS missing",
        )
    )


def get_extra_column_names(headers: DataFrame) -> list[str]:
    """Return the columns in valid headers that are not in the clean user schema, in order of first appearance."""
    columns_df = headers.where("array_size(missing) = 0").selectExpr(
        "file_id", "posexplode(names) AS (place, name)"
    )
    first_seen = (
        columns_df.groupBy("name")
        .agg(F.min(F.struct("file_id", "place")).alias("first"))
        .orderBy("first")
    )
    return free_names([row.name for row in first_seen.collect()], CLEAN_USER_COLUMNS)


def _data_lines(
    lines: DataFrame, headers: DataFrame, extras: Sequence[str] = ()
) -> DataFrame:
    """Return the non-empty lines after each header, with their split ``fields`` and a ``malformed`` flag."""
    extra_positions = F.array(
        *[F.array_position("names", F.lit(name)) for name in extras]
    ).cast("array<int>")
    layout_cols = F.expr("array_size(names) AS width"), F.expr(
        "array_size(missing) = 0 AS complete"
    )
    layouts = headers.select(
        "file_id",
        "header_no",
        "places",
        *layout_cols,
        extra_positions.alias("extra_places"),
    )
    return (
        lookup(lines.where("line != ''"), layouts, "file_id", "inner")
        .where("line_no > header_no")
        # Exploding a one-element array keeps the optimizer from repeating the split in later filters.
        .withColumn("fields", F.explode(F.array(split_fields("line"))))
        .withColumn("malformed", F.expr("(array_size(fields) <= width) IS NOT TRUE"))
    )


def parse_lines(
    lines: DataFrame, headers: DataFrame, extras: Sequence[str] = ()
) -> DataFrame:
    """Parse each data line into typed subscriber columns and an ``extra_fields`` array of the ``extras`` columns.

    ``defect`` is ``malformed`` or ``missing_columns`` for a line that cannot be parsed, and null otherwise.
    """
    # Casting one array per type instead of each column keeps Spark's generated code small enough to JIT-compile.
    fields_by_type = defaultdict(list)
    columns = []
    for index, (name, dtype) in enumerate(SUBSCRIBER_TYPES.items()):
        columns.append(f"as_{dtype}[{len(fields_by_type[dtype])}] AS {name}")
        fields_by_type[dtype].append(f"get(fields, places[{index}] - 1)")
    arrays = [
        f"transform(array({', '.join(fields)}), field -> {cast_field_sql('field', dtype)}) AS as_{dtype}"
        for dtype, fields in fields_by_type.items()
    ]
    defect = "CASE WHEN malformed THEN 'malformed' WHEN NOT complete THEN 'missing_columns' END AS defect"
    extra = f"transform(extra_places, place -> {cast_field_sql('get(fields, place - 1)', 'string')}) AS extra_fields"
    typed_df = _data_lines(lines, headers, extras).selectExpr(
        "file_id", "line_no", "line", defect, *arrays, extra
    )
    return typed_df.selectExpr(
        "file_id", "line_no", "line", "defect", *columns, "extra_fields"
    )


def parse_and_materialize(
    lines: DataFrame, headers: DataFrame, extras: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``parse_lines`` for jobs with multiple outputs. Only rejected lines keep their raw text."""
    return materialize(
        parse_lines(lines, headers, extras).withColumn(
            "line", F.expr("IF(defect IS NULL, NULL, line)")
        )
    )


def records(parsed_df: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """Return successfully parsed subscriber records with their file ID, line number and a struct of any ``extras``."""
    extra_cols = [
        F.col("extra_fields")[index].alias(name) for index, name in enumerate(extras)
    ]
    extras_struct = [F.struct(*extra_cols).alias(EXTRAS)] if extras else []
    return parsed_df.where("defect IS NULL").select(
        "file_id", "line_no", *SUBSCRIBER_COLUMNS, *extras_struct
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with the rejection ``reason``."""
    return parsed_df.where("defect IS NOT NULL").selectExpr(
        "file_id", "line_no", "line", "defect AS reason"
    )


def get_rejected_files(headers: DataFrame) -> DataFrame:
    """Return the files whose header is malformed or lacks required columns, with the rejection ``reason``."""
    return headers.where("names IS NULL OR array_size(missing) > 0").selectExpr(
        "file_id",
        "IF(names IS NULL, 'malformed', 'missing_columns') AS reason",
        "array_join(missing, ',') AS bad_columns",
    )


def file_verdicts(parsed_df: DataFrame, headers: DataFrame) -> DataFrame:
    """Validate each file as an independent batch and report the first rule it fails."""
    line_stats = parsed_df.groupBy("file_id").agg(
        F.expr("count(*) AS data_lines"),
        F.expr("bool_or(defect = 'malformed') AS has_malformed_line"),
    )
    layout_error = """CASE WHEN names IS NULL OR has_malformed_line THEN 'malformed'
                           WHEN array_size(missing) > 0 THEN 'missing_columns' END"""
    return (
        headers.join(line_stats, "file_id", "left")
        .join(validate_batches(records(parsed_df), "file_id"), "file_id", "left")
        .withColumn("fault", F.expr(layout_error))
        .selectExpr(
            "file_id",
            "coalesce(data_lines, 0) AS data_lines",
            "coalesce(fault, verdict, 'ok') AS verdict",
            """CASE WHEN fault IS NULL THEN bad_columns
                    WHEN fault = 'missing_columns' THEN array_join(missing, ',') END AS bad_columns""",
        )
    )


def schema_profile(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Report each file's columns as present, missing or extra, and infer the narrowest type that fits their values."""
    value = F.col("value")
    type_rank = (
        F.when(value.rlike(INTEGER_PATTERN), 1)
        .when(value.rlike(NUMBER_PATTERN), 2)
        .otherwise(3)
    )
    column_stats = (
        _data_lines(lines, headers)
        .where("NOT malformed")
        .selectExpr("file_id", "posexplode(fields) AS (place, value)")
        .where(F.expr(cast_field_sql("value", "string")).isNotNull())
        .groupBy("file_id", F.expr("place + 1 AS column_no"))
        .agg(F.count("*").alias("filled"), F.max(type_rank).alias("generality"))
    )
    columns_df = headers.selectExpr(
        "file_id",
        "names",
        f"explode(array_union(coalesce(names, array()), {_REQUIRED_COLUMNS_SQL})) AS column_name",
    ).withColumn(
        "column_no", F.expr("nullif(int(array_position(names, column_name)), 0)")
    )
    return columns_df.join(column_stats, ["file_id", "column_no"], "left").selectExpr(
        "file_id",
        "column_name",
        f"""CASE WHEN column_no IS NULL THEN 'missing'
                 WHEN array_contains({_REQUIRED_COLUMNS_SQL}, column_name) THEN 'present'
                 ELSE 'extra' END AS status""",
        "column_no",
        "IF(column_no IS NULL, NULL, coalesce(filled, 0)) AS filled",
        """IF(column_no IS NULL, NULL,
              array('empty', 'integer', 'float', 'text')[coalesce(generality, 0)]) AS inferred_type""",
    )
