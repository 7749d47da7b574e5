"""Test jobs against hand-computed results covering boundary values, ties and nulls."""

from tests.by_hand import CASES
from tests.runs import Run, parametrize_runs
from tests.support import assert_same_rows


@parametrize_runs(*CASES, on="by_hand")
def test_report_matches_hand_computed_result(run: Run):
    _, columns, expected = CASES[run.job]
    assert_same_rows(
        run.report, [dict(zip(columns.split(), row, strict=True)) for row in expected]
    )
