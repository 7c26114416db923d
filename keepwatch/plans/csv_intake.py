"""Ingestion jobs for the raw CSV export files."""

from pyspark.sql import DataFrame, SparkSession

from keepwatch.operators.extras import EXTRAS
from keepwatch.operators.joins import lookup
from keepwatch.operators.screening import validate_subscribers
from keepwatch.outputs import CLEAN_USERS
from keepwatch.plans.load import publish_screening, run_load
from keepwatch.runtime import run_concurrently, scratch_scope
from keepwatch.sources import exports
from keepwatch.sources.inputs import Inputs
from keepwatch.sources.store import Store


def read_exports(
    lines: DataFrame, store: Store, *, keep_extras: bool = False
) -> DataFrame:
    """Parse export lines into typed records, quarantining malformed lines and files with missing columns."""
    headers = exports.parse_file_headers(lines)
    extra_columns = exports.get_extra_column_names(headers) if keep_extras else []
    parsed = exports.parse_and_materialize(lines, headers, extra_columns)
    run_concurrently(
        store.spark,
        [
            lambda: store.write_table(
                "quarantined_lines", exports.get_rejected_lines(parsed)
            ),
            lambda: store.write_table(
                "quarantined_files", exports.get_rejected_files(headers)
            ),
        ],
    )
    return exports.records(parsed, extra_columns)


@scratch_scope()
def load_exports(
    lines: DataFrame,
    inputs: Inputs,
    store: Store,
    *,
    strict: bool = False,
    keep_extras: bool = False
) -> dict[str, str]:
    """Parse the export lines and call ``run_load`` with the resulting records as the subscribers table."""
    records = read_exports(lines, store, keep_extras=keep_extras)
    subscribers = (
        records if EXTRAS in records.columns else records.drop("file_id", "line_no")
    )
    return run_load(
        inputs.replacing(subscribers=subscribers),
        store,
        strict=strict,
        keep_extras=keep_extras,
    )


@scratch_scope()
def screen_csv_files(path: str, store: Store) -> DataFrame:
    """Validate standard CSV files as a single dataset. Quoted fields may contain line breaks.

    Writes valid records and quarantines the rest. Returns each distinct record with its count and rejection reason.
    """
    records = read_exports(
        exports.read_export_files(store.spark, path, multiline=True), store
    )
    return publish_screening(validate_subscribers(records, count_copies=True), store)


def read_subscriber_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one typed record per parseable data line, resolving columns by name from each file's header."""
    return read_exports(
        Inputs(spark, data_dir).table("export_lines"), Store(spark, output_dir)
    )


def etl_from_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules_source: str | None = None,
) -> DataFrame:
    """Run the load job on the combined records of all export files and return the published clean users."""
    inputs = Inputs(spark, data_dir, rules_source)
    store = Store(spark, output_dir)
    load_exports(inputs.table("export_lines"), inputs, store)
    return store.read_table(CLEAN_USERS)


@scratch_scope()
def etl_strict_file_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest only files that pass every check. Write and return the validation result of every file."""
    lines = Inputs(spark, data_dir).table("export_lines")
    store = Store(spark, output_dir)
    headers = exports.parse_file_headers(lines)
    parsed = exports.parse_and_materialize(lines, headers)
    validation_results = store.write_table(
        "file_verdicts", exports.file_verdicts(parsed, headers)
    )
    valid_files = validation_results.where("verdict = 'ok'").select("file_id")
    store.write_table(
        "admitted_records",
        lookup(exports.records(parsed), valid_files, "file_id", "left_semi"),
    )
    return validation_results


def csv_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the required columns and infer each column's type from its values."""
    lines = Inputs(spark, data_dir).table("export_lines")
    return exports.schema_profile(lines, exports.parse_file_headers(lines))
