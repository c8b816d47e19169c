"""End-to-end CLI tests, from synthetic export files to the dashboard."""

import json

import pytest

from footfall.cli import batch, build_parser, main, reports, streams
from footfall.sources.archive import Archive
from tests.builders import payload, collect_rows

COMMANDS = {
    command.name: command
    for command in (*streams.COMMANDS, *batch.COMMANDS, *reports.COMMANDS)
}


@pytest.fixture
def footfall(spark, tmp_path, tmp_path_factory):
    """Provide a function that runs a subcommand with temporary paths and returns its output DataFrame, if any."""

    def run_command(name: str, *args: str):
        options = COMMANDS[name].options
        output_path = str(tmp_path_factory.mktemp("result") / "table")
        paths = {
            f"--{dir_name}": tmp_path / dir_name
            for dir_name in ("topic", "archive", "views", "exports", "checkpoints")
        }
        paths |= {"--target": tmp_path / name, "--output": output_path}
        path_args = [
            f"{option}={path}" for option, path in paths.items() if option in options
        ]
        main([name, *path_args, *(["--drain"] if "--drain" in options else []), *args])
        return spark.read.parquet(output_path) if "--output" in options else None

    return run_command


@pytest.fixture
def exports(tmp_path):
    actions = [("view", "a"), ("view", "a"), ("addtocart", "a"), ("transaction", "b")]
    events = [
        json.loads(payload(second, f"v{second}", *action))
        for second, action in enumerate(actions)
    ]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "events.json").write_text(json.dumps(events))


@pytest.mark.parametrize("name", COMMANDS)
def test_help_shows_command_description_and_choices(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    help_text = capsys.readouterr().out
    assert all(
        entry in help_text
        for entry in (COMMANDS[name].function.__doc__, *COMMANDS[name].menu)
    )


@pytest.mark.usefixtures("exports")
def test_pipeline_from_export_files_to_dashboard(footfall, caplog):
    for job in ("publish", "live", "refresh"):
        footfall(job)
    assert "checkpoints/ingest: trigger" in caplog.text
    counts_df = footfall("panel", "latest-counts")
    assert collect_rows(counts_df, "event", "count") == [
        ("addtocart", 1),
        ("transaction", 1),
        ("view", 2),
    ]
    assert collect_rows(footfall("panel", "top-items")) == [(1, "a", 2, "a", 1, "b", 1)]
    assert ("view_to_cart_rate", 50.0, None) in collect_rows(
        footfall("panel", "conversion")
    )
    assert collect_rows(footfall("sql", "SELECT count(*) AS n FROM batch_view")) == [
        (4,)
    ]
    assert ("timestamp", "number", 4) in collect_rows(
        footfall("audit", "fields"), "field", "kind", "n_messages"
    )


@pytest.mark.usefixtures("exports")
def test_pipeline_from_backfill_to_merged_counts(spark, footfall, tmp_path):
    (tmp_path / "archive").mkdir()
    for job in ("backfill", "compact", "window-counts", "count-items", "publish"):
        footfall(job)
    footfall("watch", "item-counts")
    assert ("view", "a", 2, 2, 4) in collect_rows(footfall("item-counts"))
    assert Archive(spark, str(tmp_path / "compact")).read().count() == 4


def test_imported_log_can_be_replayed_to_downstream_jobs(
    spark, footfall, odd_shop, tmp_path
):
    footfall("import", f"--tracker-log={odd_shop}/events.parquet")
    footfall("add-load", f"--events={tmp_path}/archive", "--number=1")
    for job in ("replay", "screen", "sessions", "mine-offers", "offers"):
        footfall(job)
    imported_df = footfall("plan", "import_tracker_events", f"--tables={odd_shop}")
    assert (
        spark.read.parquet(str(tmp_path / "screen")).count() == imported_df.count() > 0
    )


def test_every_live_view_has_a_panel(footfall, inbox):
    inbox.deliver(payload(0), payload(1, event="addtocart"))
    for view in ("cart-outcomes", "top-items", "conversion", "visitors"):
        footfall("watch", view, "--state-partitions=1")
    assert collect_rows(
        footfall("panel", "abandoned-carts"), "visitorid", "itemid"
    ) == [("v", "i")]
    assert collect_rows(footfall("panel", "live-top-items"), "event", "rank") == [
        ("addtocart", 1),
        ("view", 1),
    ]
    assert set(
        collect_rows(footfall("panel", "live-conversion"), "view_to_cart_rate")
    ) == {(100.0,)}
    assert collect_rows(footfall("panel", "live-visitors"), "visitors") == [(1,)]
