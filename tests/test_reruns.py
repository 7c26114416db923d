"""Test that a rerun on an existing store matches a fresh run on the current tables without needless reprocessing."""

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from keepwatch.catalog import find_job
from keepwatch.plans import sql, streams
from keepwatch.runtime import MAX_BATCH_BYTES
from tests.support import assert_tables_equal, run_duckdb_sql, collect_sorted_rows

FEED_ORDER_COLUMNS = {"subscriber_updates": "received_at", "export_lines": "file_id"}


def split_feed(data_dir: str, feed_name: str) -> tuple:
    """Split a feed into earlier and later rows at the median of its ordering column."""
    feed = pq.read_table(f"{data_dir}/{feed_name}.parquet")
    is_early = (
        pc.field(FEED_ORDER_COLUMNS[feed_name])
        <= feed[FEED_ORDER_COLUMNS[feed_name]].sort()[len(feed) // 2]
    )
    return feed.filter(is_early), feed.filter(~is_early)


def copy_tables_with_feed_parts(source_dir: str, target_dir: Path, *parts: int) -> Path:
    """Copy the non-feed tables once, then add the given halves to each feed's directory as two files per half."""
    if not target_dir.exists():
        shutil.copytree(
            source_dir,
            target_dir,
            ignore=lambda *_: [
                f"{feed_name}.parquet" for feed_name in FEED_ORDER_COLUMNS
            ],
        )
    for feed_name in FEED_ORDER_COLUMNS:
        (feed_dir := target_dir / f"{feed_name}.parquet").mkdir(exist_ok=True)
        for part in parts:
            rows = split_feed(source_dir, feed_name)[part]
            pq.write_table(rows[::2], feed_dir / f"half {part}a.parquet")
            pq.write_table(rows[1::2], feed_dir / f"half {part}b.parquet")
    return target_dir


@pytest.mark.parametrize(
    ("name", "first_half", "generations"),
    [
        ("stream_daily_quality", 1, 1),
        ("stream_risk_alerts", 0, 1),
        ("stream_risk_alerts", 1, 2),
    ],
)
def test_new_files_are_processed_incrementally_unless_late_data_forces_rebuild(
    spark, awkward_tables, tmp_path, name, first_half, generations
):
    for half in (first_half, 1 - first_half):
        result_df = find_job(name)(
            spark,
            copy_tables_with_feed_parts(awkward_tables, tmp_path / "data", half),
            tmp_path,
            batches=1,
        )
    assert_tables_equal(result_df.toArrow(), run_duckdb_sql(name, awkward_tables))
    assert len(list(tmp_path.glob("backlogs/*/*"))) == generations


@pytest.mark.parametrize("name", ["stream_upsert_subscribers"])
def test_upsert_leaves_one_compacted_table_with_one_row_per_user(
    spark, awkward_tables, tmp_path, name
):
    merged_df = find_job(name)(spark, awkward_tables, tmp_path, batches=2)
    assert "Exchange" not in merged_df._jdf.queryExecution().executedPlan().toString()
    [batch_dir] = (
        path
        for path in tmp_path.glob("**/batch=*")
        if path.parent.name not in ("quarantine", "landing")
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(batch_dir)), "user_id"
    ) == collect_sorted_rows(merged_df.select("user_id").distinct())


def test_max_batch_bytes_determines_batch_count(
    spark, awkward_tables, tmp_path, configure
):
    configure(
        {
            MAX_BATCH_BYTES: str(
                Path(awkward_tables, "subscriber_updates.parquet").stat().st_size // 4
                + 1
            )
        }
    )
    for _ in range(2):
        merged_df = streams.stream_upsert_subscribers(
            spark, awkward_tables, tmp_path, batches=1
        )
        assert_tables_equal(
            merged_df.toArrow(),
            run_duckdb_sql("stream_upsert_subscribers", awkward_tables),
        )
        assert len(list(tmp_path.glob("**/commits/[0-9]"))) == 4
