"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from fleetledger.operators import errors
from tests.runs import Run, parametrize_runs
from tests.support import rows_of

DATASETS = ("sf0.01", "awkward", "empty")


@parametrize_runs("approx_active_workers", on=DATASETS)
def test_active_worker_estimates_are_within_five_percent(run: Run):
    workers_by_minute = defaultdict(set)
    for heartbeat in run.input("heartbeats"):
        workers_by_minute[heartbeat["ts"].replace(second=0, microsecond=0)].add(
            (heartbeat["cluster_id"], heartbeat["worker"])
        )
    assert sorted(row["window_start"] for row in run.report) == sorted(
        workers_by_minute
    )
    for row in run.report:
        for minutes in (1, 10):
            exact_count = len(
                set().union(
                    *(
                        workers_by_minute[row["window_start"] - timedelta(minutes=lag)]
                        for lag in range(minutes)
                    )
                )
            )
            assert abs(row[f"workers_{minutes}m"] - exact_count) <= max(
                2, 0.05 * exact_count
            )


@parametrize_runs("approx_ping_gap_quantiles", on=DATASETS)
def test_gap_quantiles_are_observed_values_within_rank_tolerance(run: Run):
    heartbeat_times = defaultdict(set)
    gaps = defaultdict(list)
    for heartbeat in run.input("heartbeats"):
        heartbeat_times[heartbeat["cluster_id"], heartbeat["worker"]].add(
            heartbeat["ts"]
        )
    for (cluster, _), timestamps in heartbeat_times.items():
        for earlier, later in pairwise(sorted(timestamps)):
            gaps[cluster].append((later - earlier).total_seconds())
    assert sorted(row["cluster_id"] for row in run.report) == sorted(gaps)
    for row in run.report:
        sorted_gaps = sorted(gaps[row["cluster_id"]])
        assert (row["n_gaps"], row["max_s"]) == (len(sorted_gaps), sorted_gaps[-1])
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_s"]
            tolerance = 0.005 * len(sorted_gaps) + 1
            assert value in sorted_gaps
            min_rank = bisect_left(sorted_gaps, value) + 1
            max_rank = bisect_right(sorted_gaps, value)
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(sorted_gaps)
                <= max_rank + tolerance
            )


@parametrize_runs("approx_frequent_errors", on=DATASETS)
def test_reports_all_frequent_errors_and_excludes_rare_ones(run: Run):
    exact_counts = Counter(
        row["error"] for row in run.input("job_history") if row["error"] is not None
    )
    total = exact_counts.total()
    assert {text for text, count in exact_counts.items() if count >= 0.002 * total} <= {
        row["error"] for row in run.report
    }
    for row in run.report:
        assert exact_counts[row["error"]] >= 0.001 * total and row["n_total"] == total
        assert abs(row["est_rows"] - exact_counts[row["error"]]) <= 0.001 * total


def test_frequent_errors_stay_accurate_beyond_sketch_capacity(spark):
    error_expr = "CASE WHEN id % 500 = 0 THEN '' WHEN id % 1100 = 1 THEN 'rare' ELSE CAST(id AS string) END AS error"
    (row,) = rows_of(
        errors.find_frequent_errors(
            spark.range(200_000).selectExpr(error_expr), share=0.002
        )
    )
    assert row["error"] == "" and abs(row["est_rows"] - 400) < 100
