"""Check that every job expressible in SQL returns the same schema and rows as its reference query."""

from fleetledger.catalog import JOBS, get_reference_sql
from tests.runs import Run, assert_scalable, parametrize_runs
from tests.support import assert_same_table, run_sql

SQL_DEFINED_JOBS = [name for name, job in JOBS.items() if get_reference_sql(job)]

# stream_final_timeouts drops rows behind its watermark, and stream_live_store applies calls in arrival order.
ORDER_DEPENDENT_STREAMS = ("stream_final_timeouts", "stream_live_store")
EXACT_STREAMS = [
    name
    for name in SQL_DEFINED_JOBS
    if name.startswith("stream_") and name not in ORDER_DEPENDENT_STREAMS
]


@parametrize_runs(*EXACT_STREAMS, on="trickled")
def test_stream_results_are_independent_of_batching_arrival_order_and_restarts(
    run: Run,
):
    assert_same_table(run.table, run_sql(run.source, get_reference_sql(JOBS[run.job])))


@parametrize_runs(*SQL_DEFINED_JOBS, on=("awkward", "sf0.001"))
def test_report_matches_reference_sql(run: Run):
    assert_same_table(run.table, run_sql(run.source, get_reference_sql(JOBS[run.job])))
    assert_scalable(run.plan)
