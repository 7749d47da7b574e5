"""ML job tests: deterministic outputs against brute-force references, and model quality on held-out data."""

import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from statistics import mean
from string import ascii_lowercase

import pytest

from fleetledger.learning import anomalies, error_families, risk
from fleetledger.plans import forecasts
from tests.runs import Run, parametrize_runs
from tests.support import (
    assert_same_rows,
    at,
    frame,
    select_sorted,
    rows_of,
    drop_columns,
    write_store,
)

JOB_CUTOFF = datetime(2025, 2, 22)
FORECASTS = {
    "predict_job_failures": ("job_history", JOB_CUTOFF, "failed", "past_errors"),
    "predict_worker_timeouts": ("heartbeats", at(1200), "timed_out", "past_timeouts"),
}


def area_under_curve(rows: list[dict], score_col: str, label_col: str) -> float:
    negatives = sorted(row[score_col] for row in rows if not row[label_col])
    ranks = (
        (
            bisect_left(negatives, row[score_col])
            + bisect_right(negatives, row[score_col])
        )
        / 2
        for row in rows
        if row[label_col]
    )
    return mean(ranks) / len(negatives)


@parametrize_runs("predict_job_failures", on=("sf0.01", "awkward", "empty"))
def test_job_failure_features_and_labels_match_reference(run: Run):
    history_by_job = defaultdict(list)
    for row in run.input("job_history"):
        history_by_job[row["cluster_id"], row["uuid"]].append(row)
    expected = []
    for job_key, rows in history_by_job.items():
        failures = [row["ts"] for row in rows if row["status"] == "error"]
        if any(row["ts"] < JOB_CUTOFF for row in rows):
            expected.append(
                (
                    *job_key,
                    sum(ts < JOB_CUTOFF for ts in failures),
                    any(JOB_CUTOFF <= ts < at(0) for ts in failures),
                )
            )
    assert select_sorted(
        run.report, "cluster_id", "uuid", "past_errors", "failed"
    ) == sorted(expected)
    assert all(0 <= row["risk"] <= 1 for row in run.report)


@parametrize_runs("predict_worker_timeouts", on=("sf0.01", "awkward"))
def test_worker_timeout_features_and_labels_match_reference(run: Run):
    def count_timeouts(timestamps: list[datetime]) -> int:
        return sum(
            later - earlier > timedelta(seconds=30)
            for earlier, later in pairwise(timestamps)
        )

    timestamps_by_worker = defaultdict(set)
    for heartbeat in run.input("heartbeats"):
        timestamps_by_worker[heartbeat["cluster_id"], heartbeat["worker"]].add(
            heartbeat["ts"]
        )
    expected = []
    for worker_key, timestamps in timestamps_by_worker.items():
        past = sorted(ts for ts in timestamps if ts < at(1200))
        future = sorted(ts for ts in timestamps if at(1200) <= ts < at(1800))
        if past and past[-1] >= at(1170):
            expected.append(
                (
                    *worker_key,
                    count_timeouts(past),
                    count_timeouts([past[-1], *future, at(1800)]) > 0,
                )
            )
    assert select_sorted(
        run.report, "cluster_id", "worker", "past_timeouts", "timed_out"
    ) == sorted(expected)


def test_heartbeat_gap_equal_to_threshold_is_not_a_timeout(spark):
    offsets = {
        "steady": [-60, -30, -30, 0, 30],
        "gone before the cut": [-30.001, 0, 30],
        "late across the cut": [-90, -30, 0.001, 30],
        "silent until after the end": [-30, 0, 29.999, 60],
    }
    heartbeats = [
        {"worker": name, "ts": at(second)}
        for name, seconds in offsets.items()
        for second in seconds
    ]
    examples_df = risk.build_worker_examples(
        frame(spark, "heartbeats", *heartbeats), at(0), timedelta(minutes=1)
    )
    expected = [
        ("late across the cut", 1, True),
        ("silent until after the end", 0, True),
        ("steady", 0, False),
    ]
    assert (
        select_sorted(
            rows_of(examples_df.where("NOT training")),
            "worker",
            "past_timeouts",
            "timed_out",
        )
        == expected
    )


@parametrize_runs(*FORECASTS, on="sf0.01")
def test_forecasts_outperform_count_baseline_and_report_metrics(run: Run):
    *_, label_col, baseline_col = FORECASTS[run.job]
    metrics = {
        "n_scored": len(run.report),
        "share": mean(row[label_col] for row in run.report),
        "mean_risk": mean(row["risk"] for row in run.report),
        "auc": area_under_curve(run.report, "risk", label_col),
        "baseline_auc": area_under_curve(run.report, baseline_col, label_col),
    }
    assert metrics["auc"] > metrics["baseline_auc"]
    assert 0.5 < metrics["mean_risk"] / metrics["share"] < 2
    assert run.output("quality") == [pytest.approx(metrics)]


@parametrize_runs(*FORECASTS, on="sf0.01")
def test_risk_scores_do_not_leak_data_after_cutoff(run: Run, spark, tmp_path):
    table, cutoff, label_col, _ = FORECASTS[run.job]
    pre_cutoff_source = write_store(
        tmp_path, {table: [row for row in run.input(table) if row["ts"] < cutoff]}
    )
    assert_same_rows(
        rows_of(getattr(forecasts, run.job)(spark, pre_cutoff_source)),
        drop_columns(run.report, label_col),
    )


@parametrize_runs("group_error_texts", on=("sf0.01", "awkward", "empty"))
def test_error_families_have_bounded_count_and_high_similarity(run: Run):
    def tokenize(text: str) -> frozenset[str]:
        return frozenset(
            word.lower() for word in re.findall("[A-Za-z]+", text.split("\n")[0])
        )

    counts = Counter(
        row["error"] for row in run.input("job_history") if tokenize(row["error"] or "")
    )
    assert select_sorted(run.report, "error", "n_rows") == sorted(counts.items())
    families, family_by_tokens = defaultdict(list), {}
    for row in run.report:
        families[row["family"]].append((-row["n_rows"], row["error"]))
        assert (
            family_by_tokens.setdefault(tokenize(row["error"]), row["family"])
            == row["family"]
        )
    for row in run.report:
        tokens = tokenize(row["error"])
        exemplar_tokens = tokenize(row["exemplar"])
        assert row["exemplar"] == min(families[row["family"]])[1]
        assert row["similarity"] == pytest.approx(
            len(tokens & exemplar_tokens) / len(tokens | exemplar_tokens)
        )
    assert set(families) <= set(range(30))
    assert not run.report or mean(row["similarity"] for row in run.report) >= 0.65


@parametrize_runs("flag_abnormal_workers", on=("sf0.01", "awkward", "empty"))
def test_every_worker_is_ranked_once_and_few_are_flagged(run: Run):
    worker_keys = {
        *select_sorted(run.input("heartbeats"), "cluster_id", "worker"),
        *select_sorted(run.input("worker_history"), "cluster_id", "name"),
        *select_sorted(
            (row for row in run.input("job_history") if row["worker"]),
            "cluster_id",
            "worker",
        ),
    }
    assert select_sorted(run.report, "cluster_id", "worker") == sorted(worker_keys)
    scores = sorted((row["score"] for row in run.report), reverse=True)
    assert select_sorted(run.report, "place", "score") == list(enumerate(scores, 1))
    assert sum(row["abnormal"] for row in run.report) <= 0.1 * len(run.report)


def test_injected_anomalies_are_flagged_with_top_feature(spark):
    periods = {f"w{n}": 9 + n % 3 for n in range(30)} | {
        "frantic": 1,
        "flapping": 10,
        "failing": 10,
    }
    heartbeats = [
        {"worker": name, "ts": at(second)}
        for name, period in periods.items()
        for second in range(0, 300, period)
    ]
    states = [
        {
            "id": n,
            "name": "flapping",
            "ts": at(-n),
            "status": "dead" if n % 2 else "alive",
        }
        for n in range(60)
    ]
    failures = [{"worker": "failing", "status": "error"}] * 50
    rows_by_table = {
        "heartbeats": heartbeats,
        "worker_history": states,
        "job_history": failures,
    }
    input_dfs = [frame(spark, table, *rows) for table, rows in rows_by_table.items()]
    flagged = rows_of(
        anomalies.rank_workers(
            anomalies.build_worker_profiles(*input_dfs), threshold=5
        ).where("abnormal")
    )
    assert select_sorted(flagged, "worker", "main_trait") == [
        ("failing", "job_errors"),
        ("flapping", "deaths"),
        ("frantic", "ping_interval"),
    ]


def test_rare_error_templates_get_own_families_despite_skew(spark):
    rng = random.Random(0)

    def generate_words(count: int) -> str:
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(count)
        )

    common, *rare = (generate_words(6) for _ in range(21))
    texts = [(f"{common} {generate_words(1)}", 1000) for _ in range(600)] + [
        (f"{template} {generate_words(1)}", 1) for template in rare * 50
    ]
    errors_df = spark.createDataFrame(texts, "error string, n int").selectExpr(
        "error", "explode(sequence(1, n))"
    )
    clustered = rows_of(error_families.cluster_errors(errors_df, 30))
    assert len({row["family"] for row in clustered}) == 21
    assert min(row["similarity"] for row in clustered) == 6 / 8
