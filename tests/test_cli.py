import json
import random

from keepwatch import catalog, cli
from keepwatch.sources.store import Store
from keepwatch.streaming.current_users import RiskAlertsJob
from tests.awkward import random_behaviour
from tests.support import (
    HEADER,
    csv_line,
    make_input_df,
    collect_sorted_rows,
    subscriber,
    update,
    write_tables,
)


def test_pipeline_runs_end_to_end_and_scoring_does_not_modify_saved_models(
    spark, tmp_path, capsys
):
    def run_cli(*args: str) -> dict:
        assert cli.main([*args, "--store", str(tmp_path / "store")]) == 0
        return json.loads(capsys.readouterr().out)

    rng = random.Random(2)
    export_path = tmp_path / "export.csv"
    lines = [
        csv_line(n, **random_behaviour(rng) | {"country": "A", "gender": "F"})
        for n in range(150)
    ]
    export_path.write_text("\n".join([HEADER, *lines]))
    assert "clean_users" in run_cli(
        "load",
        "--data",
        write_tables(tmp_path / "data"),
        "--csv",
        str(export_path),
        "--strict",
    )
    assert not run_cli("status")["churn_classifier"]
    assert "churn_classifier" in run_cli("train", "--sample", "100")
    assert run_cli("predict", "149")["churn"]["prediccion_churn"] in ("Yes", "No")
    assert sum(
        row["usuarios"] for row in run_cli("show", "confusion_matrix_best_model")
    ) in (20, 21)
    assert sum(row["usuarios"] for row in run_cli("show", "cluster_summary")) == 150

    def get_model_mtimes() -> dict:
        model_paths = [
            *tmp_path.glob("store/models/**/*"),
            *tmp_path.glob("store/tables/model_metrics_*/*"),
        ]
        return {path: path.stat().st_mtime_ns for path in model_paths}

    mtimes_before = get_model_mtimes()
    updates = [update(1, 7, 1, 1, country="Newland"), update(2, 8, None, 2)]
    run_cli(
        "update",
        "--data",
        write_tables(
            tmp_path / "later", subscribers=[subscriber(1)], subscriber_updates=updates
        ),
    )
    run_cli("score")
    scores = run_cli("show", "user_scores")
    assert sorted(row["user_id"] for row in scores) == [1, 7]
    assert all(value is not None for row in scores for value in row.values())
    assert get_model_mtimes() == mtimes_before


def test_streaming_job_resumes_from_checkpoint(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store = Store(spark, tmp_path / "store")
    args = [
        "follow",
        "risk_alerts",
        "--data",
        str(tmp_path),
        "--landing",
        str(landing_dir),
        "--store",
        store.root,
    ]
    for message in (update(1, 7, 1, 1), update(2, 7, 2, 2, days_since_last_login=22)):
        make_input_df(spark, "subscriber_updates", [message]).write.mode(
            "append"
        ).parquet(str(landing_dir))
        assert cli.main(args) == 0
    assert collect_sorted_rows(
        RiskAlertsJob(store).result(), "update_id", "previous_update_id"
    ) == [(2, 1)]


def test_expected_error_prints_message_and_exits_nonzero(spark, tmp_path, capsys):
    assert cli.main(["train", "--store", str(tmp_path / "absent")]) == 1
    assert "Run the load first" in capsys.readouterr().err


def test_jobs_command_lists_every_job(capsys):
    assert cli.main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.jobs())
