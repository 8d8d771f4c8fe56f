"""Tests for temporary storage, stored tables and incremental merge jobs."""

from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.models.clustering import Clustering
from skytally.operators.gaps import with_gaps
from skytally.plans.deliveries import merge_gaps, upsert_reports
from skytally.plans.refreshing import refresh_clustered
from skytally.queries import inputs
from skytally.queries.deliveries import (
    REFRESH_CLUSTERED_TABLE_SQL,
    UPSERT_CORRECTIONS_SQL,
)
from skytally.sources.locations import Location, new_output
from skytally.sources.stored_table import (
    IS_REMOVAL,
    ChangeId,
    ReusedNameError,
    StoredTable,
)
from skytally.sources.tables import SCHEMAS
from skytally.sources.workspace import (
    materialize,
    scratch_tables,
    shared_folder,
    create_local_dataframe,
)
from tests.helpers import (
    assert_same_rows,
    collect_column,
    rows,
    count_rows_on_disk,
    run_sql,
    utc,
    work_done,
)


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Location(spark, shared_folder(spark)).path.removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch:
        files = [
            Location(spark, file) for file in write_scratch(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )


def test_interrupted_output_is_not_committed(spark, tmp_path):
    with pytest.raises(InterruptedError), new_output(
        spark, str(tmp_path / "out")
    ) as staging_dir:
        (staging_dir / "half.json").write_json({})
        raise InterruptedError
    assert not (tmp_path / "out").exists()


class TestStoredTable:
    @pytest.fixture
    def reopen(self, spark, tmp_path):
        return lambda partitioning="id div 10": StoredTable(
            spark, str(tmp_path), "id bigint", partitioning
        )

    def test_append_is_idempotent_per_change_id(self, spark, reopen):
        for batch_id in (0, 1, 1, 0):
            reopen().append(
                ChangeId("feed", batch_id), spark.range(batch_id, batch_id + 1)
            )
        assert sorted(collect_column(reopen().read(), "id")) == [0, 1]

    def test_merge_rewrites_only_affected_partitions(self, spark, reopen):
        reopen().append(ChangeId("first"), spark.range(0, 30, 2))
        unaffected_files = set(reopen().read([0, 2]).inputFiles())
        replaced_files = reopen().read([1]).inputFiles()
        reopen().merge(
            ChangeId("second"),
            spark.range(10, 13),
            lambda combined_df: combined_df.distinct(),
        )
        assert set(reopen().read([0, 2]).inputFiles()) == unaffected_files
        assert sorted(collect_column(reopen().read([1]), "id")) == [
            10,
            11,
            12,
            14,
            16,
            18,
        ]
        assert [*map(Path, reopen().unused_folders())] == [
            Path(replaced_files[0]).parent
        ]

    def test_compaction_preserves_rows_and_applied_change_ids(self, spark, reopen):
        reopen().append(ChangeId("feed", 0), spark.range(15))
        reopen().append(ChangeId("feed", 1), spark.range(5))
        reopen().compact()
        assert sorted(collect_column(reopen().read(), "id")) == sorted(
            [*range(15), *range(5)]
        )
        assert [Path(folder).name for folder in reopen().unused_folders()] == [
            "part=0"
        ] * 2
        assert reopen().has(ChangeId("feed", 1))

    def test_revise_updates_and_deletes_rows_and_compacts_past_folder_limit(
        self, spark, reopen, monkeypatch
    ):
        monkeypatch.setattr("skytally.sources.stored_table._MAX_FOLDERS", 3)
        reopen().append(
            ChangeId("first"),
            spark.createDataFrame([(1,), (1,), (2,), (15,)], "id bigint"),
        )
        reopen().revise(
            ChangeId("one copy"),
            reopen().read_with_places().filter("id = 1").limit(1).replace(1, 3, "id"),
        )
        reopen().revise(
            ChangeId("again"),
            reopen().read_with_places().filter("id = 3").replace(3, 4, "id"),
        )
        assert sorted(collect_column(reopen().read(), "id")) == [1, 2, 4, 15]
        assert reopen().unused_folders() == []
        tombstones_df = (
            reopen()
            .read_with_places()
            .filter("id < 10")
            .withColumn(IS_REMOVAL, F.lit(True))
        )
        reopen().revise(ChangeId("removal"), tombstones_df)
        assert collect_column(reopen().read(), "id") == [15]
        assert (reopen().partitions(), len(reopen().unused_folders())) == ([1], 4)

    def test_existing_table_keeps_its_partitioning(self, spark, reopen):
        reopen().append(ChangeId("first"), spark.range(15))
        reopen("id").append(ChangeId("second"), spark.range(15))
        assert reopen().partitions() == [0, 1]

    def test_failure_before_commit_leaves_table_unchanged(
        self, spark, reopen, monkeypatch
    ):
        def raise_interrupted(*_):
            raise InterruptedError

        reopen().append(ChangeId("first"), spark.range(2))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Location, "move_to", raise_interrupted)
            reopen().replace_partitions(ChangeId("second"), spark.range(5, 6))
        assert sorted(collect_column(reopen().read(), "id")) == [0, 1]
        reopen().replace_partitions(ChangeId("second"), spark.range(5, 6))
        assert collect_column(reopen().read(), "id") == [5]


def test_upsert_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    early_df, middle_df, late_df = inputs.deliveries(
        inputs.raw(spark, awkward_dir), 2015, 2020
    ).values()
    for batch_df in (late_df, early_df, late_df, middle_df):
        result_df = upsert_reports(batch_df, str(tmp_path), expected_rows=10**9)
    assert_same_rows(result_df, run_sql(UPSERT_CORRECTIONS_SQL, awkward_dir))


def create_daily_df(spark, *days: int):
    records = [(day, utc(f"2020-01-{day:02d}"), utc("2021-01-01")) for day in days]
    return spark.createDataFrame(
        records, "id long, ts timestamp, received_at timestamp"
    )


def test_late_row_rewrites_only_its_partition_and_the_next(spark, tmp_path):
    before_df = merge_gaps(
        create_daily_df(spark, 1, 3, 9, 20),
        "stored",
        str(tmp_path),
        expected_rows=10**12,
    )
    after_df = merge_gaps(create_daily_df(spark, 5), "late", str(tmp_path))
    gap_days_df = after_df.select(
        "id", F.col("gap_minutes") / 1440, F.col("old_gap_minutes") / 1440, "change"
    )
    assert sorted(rows(gap_days_df)) == [
        (1, 0, 0, "unchanged"),
        (3, 2, 2, "unchanged"),
        (5, 2, None, "inserted"),
        (9, 4, 6, "updated"),
        (20, 11, 11, "unchanged"),
    ]
    assert (
        len(
            {
                Path(file).parent
                for file in set(after_df.inputFiles()) - set(before_df.inputFiles())
            }
        )
        == 2
    )
    assert sorted(
        rows(merge_gaps(create_daily_df(spark, 5), "late", str(tmp_path)))
    ) == sorted(rows(after_df))


@pytest.mark.parametrize(
    "order", list(permutations([(10, 10, 12), (1, 10, 30), (11, 20)]))[::3]
)
def test_merged_gaps_match_full_recompute(spark, tmp_path, order):
    for days in order:
        merged_df = merge_gaps(
            create_daily_df(spark, *days),
            str(days),
            str(tmp_path),
            expected_rows=10**12,
        )
    expected_df = with_gaps(create_daily_df(spark, *sum(order, ())))
    assert sorted(rows(merged_df.select(*expected_df.columns))) == sorted(
        rows(expected_df)
    )


def test_batches_are_deduplicated_by_content_not_name(spark, tmp_path):
    merge_gaps(create_daily_df(spark, 1, 9), "in/a", str(tmp_path))
    merged_rows = sorted(
        rows(merge_gaps(create_daily_df(spark, 5, 6), "in/b", str(tmp_path)))
    )
    assert (
        sorted(rows(merge_gaps(create_daily_df(spark, 6, 5), "in/b/", str(tmp_path))))
        == merged_rows
    )
    with pytest.raises(ReusedNameError):
        merge_gaps(create_daily_df(spark, 5, 7), "in/b", str(tmp_path))


IS_LATE = "pmod(xxhash64(id, received_at), 100) = 0"


def test_sparse_upsert_writes_at_most_batch_row_count(spark, medium_dir, tmp_path):
    raw_df = inputs.raw(spark, medium_dir)
    n_stored = upsert_reports(raw_df.filter(f"NOT {IS_LATE}"), str(tmp_path)).count()
    assert_same_rows(
        upsert_reports(raw_df.filter(IS_LATE), str(tmp_path)),
        run_sql(UPSERT_CORRECTIONS_SQL, medium_dir),
    )
    assert 0 < count_rows_on_disk(tmp_path) - n_stored <= raw_df.filter(IS_LATE).count()


def test_sparse_gap_merge_writes_at_most_twice_batch_row_count(
    spark, medium_dir, tmp_path
):
    events_df = inputs.timed(spark, medium_dir).select("ts", "received_at", "id")
    n_stored = merge_gaps(
        events_df.filter(f"NOT {IS_LATE}"), "stored", str(tmp_path)
    ).count()
    merged_df = merge_gaps(events_df.filter(IS_LATE), "late", str(tmp_path))
    expected_df = with_gaps(events_df)
    assert sorted(rows(merged_df.select(expected_df.columns))) == sorted(
        rows(expected_df)
    )
    assert (
        0
        < count_rows_on_disk(tmp_path) - n_stored
        <= 2 * events_df.filter(IS_LATE).count()
    )


def test_refresh_is_idempotent_order_independent_and_resumable(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    raw_df = inputs.raw(spark, awkward_dir)
    model = inputs.clustering(spark, awkward_dir, "current")
    initial_df, incremental_df = (
        raw_df.filter(f"pmod(hash(*), 8) {operator} 0") for operator in ("!=", "=")
    )
    snapshot = refresh_clustered(initial_df, model, str(tmp_path)).toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("skytally.plans.refreshing.clean", raise_interrupted)
        refresh_clustered(incremental_df, model, str(tmp_path))
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), snapshot)
    for _ in range(2):
        result_df = refresh_clustered(incremental_df, model, str(tmp_path))
        assert_same_rows(result_df, run_sql(REFRESH_CLUSTERED_TABLE_SQL, awkward_dir))


ONE_CENTRE = Clustering(np.zeros((1, 2)))


def make_raw_reports(spark, *versions):
    """Build synthetic raw reports from (id, minute within a fixed hour, arrival year) tuples."""
    reports = [
        (
            report_id,
            minute and f"1/1/2020 0:{minute}",
            None,
            "disk",
            "5",
            "1",
            "2",
            "",
            year and utc(f"{year}-01-01"),
        )
        for report_id, minute, year in versions
    ]
    return create_local_dataframe(spark, reports, SCHEMAS["raw_observations"])


def test_small_batch_refresh_limits_table_scans(spark, tmp_path):
    n_stored = 5000
    refresh_clustered(
        make_raw_reports(spark, *[(i, 10 + i % 20, 2021) for i in range(n_stored)]),
        ONE_CENTRE,
        str(tmp_path),
    )
    with work_done(spark) as metrics:
        refresh_clustered(
            make_raw_reports(spark, (1, 40, 2022), (-1, 50, 2022)),
            ONE_CENTRE,
            str(tmp_path),
        )
    # One scan of the raw versions and three of the clean rows: for removals, the timeline and corrections.
    assert metrics["rows_read"] // n_stored == 4
    with work_done(spark) as metrics:
        refresh_clustered(
            make_raw_reports(spark, (2, 40, 2020), (-2, 45, 2022)),
            ONE_CENTRE,
            str(tmp_path),
        )
    # A stale version needs one extra scan to look up the current version.
    assert metrics["rows_read"] // n_stored <= 5


def test_incremental_batch_is_scanned_once(spark, tmp_path):
    n_copies = 5000
    refresh_clustered(make_raw_reports(spark, (1, 10, 2021)), ONE_CENTRE, str(tmp_path))
    batch_df = materialize(make_raw_reports(spark, *[(2, 20, 2022)] * n_copies))
    with work_done(spark) as metrics:
        refresh_clustered(batch_df, ONE_CENTRE, str(tmp_path), expected_rows=n_copies)
    assert metrics["rows_read"] // n_copies == 1


def test_refresh_handles_nulls_duplicate_ids_and_empty_batches(spark, tmp_path):
    def refresh_gaps(*versions):
        result_df = refresh_clustered(
            make_raw_reports(spark, *versions), ONE_CENTRE, str(tmp_path)
        )
        return sorted(rows(result_df.select("id", "gap_minutes")))

    first_batch = [
        (None, 10, 2021),
        (1, 20, 2022),
        (1, 20, 2022),
        (2, 20, 2021),
        (3, 30, 2021),
        (4, 30, 2022),
    ]
    assert refresh_gaps() == []
    assert (
        refresh_gaps(*first_batch)
        == refresh_gaps()
        == [(1, 0), (2, 0), (3, 10), (4, 0)]
    )
    # Report 5 becomes the earliest, report 3 (first at its timestamp) gets a null timestamp, and report 4 is stale.
    second_batch = [(None, 11, 2023), (5, 15, 2023), (3, None, 2023), (4, 59, 2020)]
    assert refresh_gaps(*second_batch) == [(1, 0), (2, 5), (4, 10), (5, 0)]
    assert refresh_gaps(*[(report_id, None, 2024) for report_id in range(6)]) == []
    assert refresh_gaps((1, 10, 2025), (2, 40, 2025), (7, 40, None)) == [
        (1, 0),
        (2, 0),
        (7, 30),
    ]
