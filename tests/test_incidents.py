"""Test that a flapping worker's failures are matched exactly to its jobs, without shuffling the resulting pairs."""

from fleetledger.catalog import get_reference_sql
from fleetledger.plans import reliability
from tests.support import assert_same_table, at, get_physical_plan, run_sql, write_store


def test_flapping_worker_matches_are_exploded_after_last_join(either_spark, tmp_path):
    worker_history = [
        {"id": n, "name": "w", "ts": at(n / 2), "status": ("dead", "alive")[n % 2]}
        for n in range(2, 1202)
    ]
    # The nth failure occurs at second n. Job intervals start and end on both sides of every block boundary.
    boundaries = (0, 1, 254, 255, 256, 257, 511, 512, 600, 601)
    intervals = [
        (start, end)
        for start in boundaries
        for end in (*boundaries, None)
        if end is None or start <= end
    ]
    changes = [
        {
            "uuid": f"{start}-{end}",
            "ts": at(second),
            "status": "running",
            "worker": worker,
        }
        for start, end in intervals
        for second, worker in ((start, "w"), (end, "spare"))
        if second is not None
    ]
    job_history = [{**change, "id": n} for n, change in enumerate(changes)]
    source = write_store(
        tmp_path, {"worker_history": worker_history, "job_history": job_history}
    )

    report_df = reliability.failover_times(either_spark, source)
    matches = report_df.toArrow()
    assert len(matches) == sum(
        min(600 if end is None else end, 600) - min(start, 600)
        for start, end in intervals
    )
    assert_same_table(
        matches, run_sql(source, get_reference_sql(reliability.failover_times))
    )
    plan_after_explode = get_physical_plan(report_df).partition("Generate")[0]
    assert [
        operator
        for operator in ("Join", "Exchange", "Sort")
        if operator in plan_after_explode
    ] == []
