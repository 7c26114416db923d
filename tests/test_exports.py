import csv
import io
import random

import pytest

from keepwatch.errors import SourceNotFoundError
from keepwatch.functions.csv_text import split_fields
from keepwatch.plans import csv_intake
from keepwatch.runtime import create_local_df
from keepwatch.sources import exports
from keepwatch.sources.store import Store
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import HEADER, csv_line, collect_sorted_rows


def test_split_fields_round_trips_python_csv_writer_output(spark):
    rng = random.Random(5)
    records = [
        ["".join(rng.choices('a,"\\ é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    records.append(['long "' * 100_000, ""])

    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(fields)
        return buffer.getvalue()

    lines_df = create_local_df(
        spark, [(to_csv_line(fields),) for fields in records], "line string"
    )
    assert [
        fields for (fields,) in lines_df.select(split_fields("line")).collect()
    ] == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic lines with deliberately malformed quoting.
    lines_df = create_local_df(
        spark,
        [('a,"open',), ('"a"b,c',), ('a"b,c',), ('"a""',), (' "a",b',)],
        "line string",
    )
    assert (
        collect_sorted_rows(lines_df.select(split_fields("line").alias("fields")))
        == [(None,)] * 5
    )


def test_unparseable_lines_and_files_are_quarantined(spark, awkward_tables, tmp_path):
    csv_intake.read_subscriber_csv(spark, awkward_tables, tmp_path)
    store = Store(spark, tmp_path)
    assert collect_sorted_rows(
        store.read_table("quarantined_lines"), "file_id", "line_no", "reason"
    ) == [
        (6, 2, "missing_columns"),
        (7, 2, "malformed"),
        *[(8, line_no, "malformed") for line_no in (3, 4, 5)],
    ]
    quarantined_files = collect_sorted_rows(
        store.read_table("quarantined_files"), "file_id", "reason"
    )
    assert quarantined_files == [
        (5, "missing_columns"),
        (6, "missing_columns"),
        (7, "malformed"),
    ]


def test_strict_validation_accepts_or_rejects_whole_files(
    spark, awkward_tables, tmp_path
):
    validation_df = csv_intake.etl_strict_file_gate(spark, awkward_tables, tmp_path)
    accepted_counts_df = (
        Store(spark, tmp_path).read_table("admitted_records").groupBy("file_id").count()
    )
    assert collect_sorted_rows(accepted_counts_df) == collect_sorted_rows(
        validation_df.where("verdict = 'ok' AND data_lines > 0"),
        "file_id",
        "data_lines",
    )
    assert collect_sorted_rows(accepted_counts_df) == [
        (-5, 60),
        (1, 1),
        (2, 2),
        (3, 1),
        (2**40, 1),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    lines = [HEADER, "", *map(csv_line, range(300))]
    (tmp_path / "large.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "small.csv").write_text("\n".join(lines[:4]))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "100",
        }
    )
    lines_df = exports.read_export_files(spark, tmp_path)
    for file_name, expected in {"large.csv": lines, "small.csv": lines[:4]}.items():
        assert collect_sorted_rows(
            lines_df.where(lines_df.file_path.endswith(file_name)), "line_no", "line"
        ) == list(enumerate(expected, start=1))
    with pytest.raises(SourceNotFoundError):
        exports.read_export_files(spark, tmp_path / "absent")


def test_write_csv_preserves_values_and_overwrites_previous_export(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        '"',
        '""',
        "\\",
        "#note",
        "\r",
        "\n",
        " ",
        "\t",
        "\N{BYTE ORDER MARK}mark",
        "x" * 50_000,
    ]
    doubles = [None, 0.1 + 0.2, 1e-320, 1.7976931348623157e308]
    rows = [
        (text, row_id, doubles[row_id % 4], text) for row_id, text in enumerate(texts)
    ]
    df = create_local_df(
        spark, rows, "first string, id bigint, amount double, last string"
    )
    store = Store(spark, tmp_path)
    for _ in range(2):
        store.write_csv("export", df)
    assert collect_sorted_rows(
        store.read_csv("export", df.schema)
    ) == collect_sorted_rows(df)
