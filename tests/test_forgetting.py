"""Tests for retention and erasure across interrupted and repeated runs. All events are synthetic."""

import pytest

from footfall.jobs.forgetting import (
    ERASURE_RECEIPTS,
    all_time_counts,
    erase_visitors,
    apply_retention,
)
from footfall.sources import archive as archive_module
from footfall.sources.archive import Archive
from tests.builders import at, make_events_df, collect_rows, make_df

SECONDS_PER_DAY = 86400
EVENTS = [(-2 * SECONDS_PER_DAY - 0.001, "old", "view", "i")] * 2 + [
    (-2 * SECONDS_PER_DAY, "v", "view", "i"),
    (None, "w", None, None),
]


def read_archived_visitors(archive: Archive) -> list[str]:
    """Return the sorted, distinct visitor IDs in all archived loads, including incomplete ones."""
    events_df = archive.spark.read.parquet(archive.loads.path, recursiveFileLookup=True)
    return sorted(
        {visitor_id for (visitor_id,) in collect_rows(events_df, "visitorid")}
    )


def test_retention_is_idempotent_after_interruption(
    spark, archive, tmp_path, monkeypatch
):
    archive.append(make_events_df(spark, EVENTS))
    target_archive = Archive(spark, str(tmp_path / "successor"))
    original_write = archive_module.write_marked

    def fail_on_partitioned_write(df, path, **partitions):
        if partitions:
            raise InterruptedError
        original_write(df, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(archive_module, "write_marked", fail_on_partitioned_write)
        apply_retention(archive, target_archive, at(0).date(), days_kept=2)
    for _ in range(2):
        apply_retention(archive, target_archive, at(0).date(), days_kept=2)
    counts = collect_rows(
        all_time_counts(target_archive), "day", "total_count", "expired"
    )
    assert counts == [
        (None, 1, False),
        (at(-3 * SECONDS_PER_DAY).date(), 2, True),
        (at(-2 * SECONDS_PER_DAY).date(), 1, False),
    ]
    assert (
        read_archived_visitors(target_archive) == ["v", "w"]
        and archive.read().count() == 4
    )


def test_counts_and_erasure_receipts_persist_across_archive_rewrites(
    spark, archive, tmp_path
):
    archive.append(make_events_df(spark, EVENTS))
    second, third, fourth = (
        Archive(spark, str(tmp_path / name)) for name in ("second", "third", "fourth")
    )
    apply_retention(archive, second, at(0).date(), days_kept=2)
    second.append(make_events_df(spark, EVENTS[:1]))
    erase_visitors(
        second,
        third,
        make_df(spark, [("w",), ("w",), ("unknown",), (None,)], "visitorid string"),
    )
    apply_retention(third, fourth, at(0).date(), days_kept=1)

    assert read_archived_visitors(third) == ["old", "v"]
    assert collect_rows(all_time_counts(fourth), "total_count", "expired") == [
        (1, True),
        (3, True),
    ]
    assert collect_rows(fourth.notes()[ERASURE_RECEIPTS].drop("erased_at")) == [(2, 1)]


def test_retention_requires_unused_target_directory(spark, archive, tmp_path):
    other_archive = Archive(spark, str(tmp_path / "other"))
    for target_archive in (archive, other_archive):
        target_archive.append(make_events_df(spark, EVENTS))
    with pytest.raises(ValueError, match="of its own"):
        apply_retention(archive, archive, at(0).date())
    with pytest.raises(FileExistsError):
        apply_retention(archive, other_archive, at(0).date())
