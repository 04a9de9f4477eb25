from __future__ import annotations

import json

import pytest

from twinsite.catalog import all_queries
from twinsite.cli import main
from twinsite.commands import COMMANDS


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the exit code and output."""

    def run_command(line: str) -> tuple[int, str]:
        exit_code = main(
            [arg.replace("~", str(tmp_path)) for arg in line.split()], spark
        )
        captured = capsys.readouterr()
        return exit_code, captured.err if exit_code else captured.out

    return run_command


def test_ingest_sync_and_validate(run, tmp_path):
    (tmp_path / "settings.txt").write_text("--folder=/bank/\n--file-name=t.parquet\n")
    assert (
        json.loads(
            run("ingest --rows 100 --seed 42 --base-uri ~/near @~/settings.txt")[1]
        )["row_count"]
        == 100
    )
    report = json.loads(
        run("sync --source-uri ~/near --target-uri ~/far @~/settings.txt")[1]
    )
    assert (report["action"], report["row_count"], len(report["preview"])) == (
        "new",
        100,
        5,
    )
    validate_command = (
        "validate --source ~/near/bank/t.parquet --target ~/far/bank/t.parquet"
    )
    assert run(validate_command)[0] == 0
    run("ingest --rows 101 --seed 42 --base-uri ~/near @~/settings.txt")
    exit_code, stderr = run(validate_command)
    assert exit_code == 1 and "'missing_rows': 1" in stderr


def test_exit_codes_distinguish_rejected_sync_from_usage_error(run):
    exit_code, stderr = run("sync-path --source ~/absent --target ~/copy")
    assert exit_code == 1 and "missing_source" in stderr
    assert run("sync-all --sources ~/a ~/b --targets ~/c")[0] == 2
    with pytest.raises(SystemExit, match="2"):
        run("sync --source-uri ~/near --folder bank --file-name t")


def test_daily_pipeline_fails_when_ingest_is_skipped(run):
    daily_command = "daily --primary ~/primary --replica ~/replica --journal ~/journal"
    assert (
        json.loads(run(f"{daily_command} --logical-date 2025-06-10")[1])[
            "target_action"
        ]
        == "new"
    )
    exit_code, stderr = run(
        f"{daily_command} --logical-date 2025-06-11 --delivery ~/nothing"
    )
    assert exit_code == 1 and "skipped" in stderr


def test_daily_sync_returns_retry_exit_code_until_ingest_succeeds(run):
    options = "--primary ~/primary --replica ~/replica --journal ~/journal --logical-date 2025-06-10"
    assert run(f"daily-sync {options}")[0] == 75
    assert json.loads(run(f"daily-ingest {options}")[1])["ingest_state"] == "success"
    assert json.loads(run(f"daily-sync {options}")[1])["target_action"] == "new"


def test_manifests_detect_drift_and_patch_repairs_replica(run):
    run("ingest --rows 300 --seed 1 --base-uri ~ --folder / --file-name source")
    replica_path = json.loads(
        run("sync-staged --source ~/source --replica ~/replica")[1]
    )["path"]
    run("ingest --rows 310 --seed 1 --base-uri ~ --folder / --file-name source")
    run("day-manifest --dataset ~/source --manifest ~/ours")
    run(f"day-manifest --dataset {replica_path} --manifest ~/theirs")
    exit_code, stderr = run(
        "compare-manifests --source-manifest ~/ours --target-manifest ~/theirs"
    )
    assert exit_code == 1 and "the sites differ" in stderr

    run("range-manifest --replica ~/replica --manifest ~/ranges")
    assert (
        json.loads(
            run("make-patch --source ~/source --manifest ~/ranges --patch ~/patch")[1]
        )["patch_rows"]
        == 11
    )
    patched_path = json.loads(
        run("apply-patch --replica ~/replica --patch ~/patch")[1]
    )["path"]
    run(f"day-manifest --dataset {patched_path} --manifest ~/mended")
    assert (
        run("compare-manifests --source-manifest ~/ours --target-manifest ~/mended")[0]
        == 0
    )


def test_manages_replica_versions_across_runs(run):
    run("ingest --rows 5 --seed 1 --base-uri ~ --folder / --file-name source")
    for command in [
        "sync-staged --source ~/source --consistent",
        "compact",
        "roll-back",
    ]:
        assert run(f"{command} --replica ~/replica")[0] == 0
    listing = json.loads(run("versions --replica ~/replica")[1])
    assert (listing["current"], len(listing["versions"])) == (1, 2)
    run("adopt --dataset ~/source --replica ~/replica")
    assert json.loads(run("scrub --replica ~/replica")[1]) == {
        "current": 3,
        "sound_versions": [1],
    }


def test_compacted_replica_accepts_new_ids_and_reports_expired_bytes(run):
    run("ingest --rows 5 --seed 1 --base-uri ~ --folder / --file-name source")
    assert (
        json.loads(run("sync-new-ids --source ~/source --target ~/flat")[1])[
            "row_count"
        ]
        == 5
    )
    for command in ["adopt --dataset ~/flat", "compact"]:
        assert run(f"{command} --replica ~/replica")[0] == 0
    run("ingest --rows 8 --seed 1 --base-uri ~ --folder / --file-name source")
    report = json.loads(
        run("sync-new-ids --source ~/source --target ~/replica --retain 1")[1]
    )
    (expired_bytes,) = report["unused_bytes"].values()
    assert (
        expired_bytes > 0
        and run("validate --source ~/source --target ~/replica")[0] == 0
    )


def test_stream_sync_once_processes_available_data(run):
    run("ingest --rows 5 --seed 1 --base-uri ~ --folder inbox --file-name first")
    assert "TXN0005" in run("stream-sync --inbox ~/inbox --root ~/job --once")[1]


def test_query_applies_options_and_writes_output(spark, run, small_tables, tmp_path):
    options = f"--data-dir {small_tables} --period 2025-06-01/2025-06-02 --output ~/out"
    assert run(f"query replica_staleness {options}")[0] == 0
    assert (
        spark.read.parquet(str(tmp_path / "out"))
        .select("report_date")
        .distinct()
        .count()
        == 2
    )


@pytest.mark.parametrize(
    ("line", "names"), [("--help", COMMANDS), ("query --help", all_queries())]
)
def test_help_lists_all_commands_and_queries(run, capsys, line, names):
    with pytest.raises(SystemExit, match="0"):
        run(line)
    assert set(names) <= set(capsys.readouterr().out.split())
