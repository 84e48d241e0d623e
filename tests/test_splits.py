import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_rows, values
from tests.hospital import read_rows
from wardset.operators import splits
from wardset.operators.annotations import table_keys
from wardset.plans.splits import approx_split_cutoffs, split_database, split_task_tables
from wardset.sources.saved import SavedTable

START = datetime(2024, 3, 10, 2, 30)


def make_timestamps_df(table, timestamps):
    return table("time timestamp_ntz", *((ts,) for ts in timestamps))


@pytest.mark.parametrize(
    ("n", "val", "test"), [(1, 0, 0), (10, 7, 8), (20, 14, 17), (90, 62, 76)]
)
def test_cutoff_positions_use_double_precision(table, n, val, test):
    timestamps = [START + timedelta(days=day) for day in range(n)]
    sizes = splits.split_sizes(make_timestamps_df(table, [None, *timestamps]), "time")
    assert_rows(sizes, [(timestamps[val], timestamps[test], val, test - val, n - test)])


@pytest.mark.parametrize("spread_seconds", [0, 1e-5, 3, 1e5, 1e10])
def test_cutoffs_match_full_sort(table, spread_seconds):
    rng = random.Random(0)
    offsets = [rng.uniform(-1, 1) * spread_seconds for _ in range(200)] + [0] * 100
    timestamps = sorted(START + timedelta(seconds=offset) for offset in offsets)
    val = timestamps[int(300 * 0.7)]
    test = timestamps[int(300 * 0.85)]
    train_end = bisect_left(timestamps, val)
    val_end = bisect_left(timestamps, test)
    sizes = splits.split_sizes(make_timestamps_df(table, timestamps), "time")
    assert_rows(sizes, [(val, test, train_end, val_end - train_end, 300 - val_end)])


def test_cutoffs_reject_all_null_timestamps_and_unordered_fractions(table):
    with pytest.raises(splits.NoTimesError, match="the column time has no value"):
        splits.split_cutoffs(make_timestamps_df(table, [None]), "time")
    with pytest.raises(ValueError, match="ascending"):
        splits.split_cutoffs(make_timestamps_df(table, [START]), "time", (0.9, 0.5))


def test_purged_split_drops_windows_overlapping_next_split(table):
    days = [START + timedelta(days=day) for day in range(7)]
    df = make_timestamps_df(table, [None, *days])
    cutoffs = splits.Cutoffs(days[2], days[5])
    assert values(splits.temporal_split(df, "time", cutoffs), "split").count(None) == 1
    expected_splits = {0: "train", 2: "val", 3: "val", 5: "test", 6: "test"}
    purged = splits.purged_split(df, "time", cutoffs, timedelta(days=1))
    assert_rows(purged, [(days[day], split) for day, split in expected_splits.items()])


@pytest.mark.parametrize("data", ["sample", "hospital"])
def test_approx_cutoffs_are_within_rank_tolerance(spark, request, data):
    folder = request.getfixturevalue(data)
    timestamps = sorted(
        filter(None, (row["charttime"] for row in read_rows(folder, "chartevents")))
    )
    estimates = {
        row.cutoff_name: row for row in approx_split_cutoffs(spark, folder).collect()
    }
    for name, fraction in (("val", 0.7), ("test", 0.85)):
        cutoff = estimates[name].cutoff_time
        tolerance = 0.001 * len(timestamps) + 2
        assert estimates[name].time_count == len(timestamps)
        first = bisect_left(timestamps, cutoff)
        last = bisect_right(timestamps, cutoff) - 1
        assert (
            first <= last
            and first - tolerance <= int(len(timestamps) * fraction) <= last + tolerance
        )


def test_approx_cutoffs_are_null_when_all_timestamps_are_null(table):
    estimates = splits.approx_cutoffs(make_timestamps_df(table, [None]), "time")
    assert_rows(estimates, [("val", 0, None), ("test", 0, None)])


def test_rerun_overwrites_task_tables(spark, hospital, tmp_path):
    first_run = split_task_tables(spark, hospital, str(tmp_path)).collect()
    assert_rows(split_task_tables(spark, hospital, str(tmp_path)), first_run)
    for row in first_run:
        saved = SavedTable(spark, str(tmp_path / row.task / row.split)).read()
        assert saved.count() == row.row_count
        assert table_keys(saved).time_column == "study_time"


def test_split_partition_can_be_read_directly(spark, hospital, tmp_path):
    counts = split_database(spark, hospital, str(tmp_path))
    expected = (
        counts.where("table_name = 'chartevents' AND split = 'train'").first().row_count
    )
    [partition_dir] = tmp_path.glob("chartevents/*/split=train")
    assert spark.read.parquet(str(partition_dir)).count() == expected > 0


def test_late_arriving_rows_are_split_by_recorded_time(table):
    val = START + timedelta(days=1)
    test = START + timedelta(days=2)
    cases = [(START, START, "train"), (START, None, "train"), (START, val, "val")]
    cases += [(START, test, "test"), (val, START, "val"), (None, START, None)]
    df = table(
        "time timestamp_ntz, entered timestamp_ntz", *(case[:2] for case in cases)
    )
    actual = splits.temporal_split(
        df, "time", splits.Cutoffs(val, test), recorded="entered"
    )
    assert_rows(actual, cases)
