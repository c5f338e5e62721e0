"""The physical plans keep their scale properties: partial aggregation before
every shuffle of a hot key, windows over pre-aggregated rows only, and
column pruning and filters pushed into the scan."""

from riskweave.plans import reports, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges_fed_by_partial_aggregates(plan: str) -> bool:
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if "HashAggregate" not in below or "partial_" not in below:
                return False
    return True


def test_recipient_exposure_combines_before_each_shuffle(spark, sf_dir):
    plan = _plan(reports.recipient_exposure(spark, sf_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert _exchanges_fed_by_partial_aggregates(plan)
    assert "Join" not in plan


def test_sender_reports_combine_before_shuffle(spark, sf_dir):
    for df in (reports.sender_activity(spark, sf_dir), reports.fraud_by_type_and_fromto(spark, sf_dir)):
        assert _exchanges_fed_by_partial_aggregates(_plan(df))


def test_velocity_window_reads_aggregated_rows(spark, sf_dir):
    plan = _plan(reports.sender_velocity(spark, sf_dir))
    lines = plan.splitlines()
    window_at = next(i for i, line in enumerate(lines) if "Window [" in line)
    below = "\n".join(lines[window_at + 1 : window_at + 4])
    assert "HashAggregate" in below  # the window's input is the (sender, step) aggregate


def test_scoring_prunes_columns_and_pushes_filters(spark, sf_dir):
    plan = _plan(scoring.batch_score_frozen_model(spark, sf_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "isFraud" not in scan and "isFlaggedFraud" not in scan
    assert "IsNotNull(amount)" in scan
