"""Shop floor analyses on made-up attempts, days apart so that runs and moves cross midnight."""

from retestlens.operators import shopfloor as sf
from retestlens.operators.normalize import normalize
from retestlens.sources.readers import rows_source


def log(spark, attempts):
    rows = [
        (int(at[:8]), at, unit, "M", "L1", "10.0.0.1", "J1", "T", result, item, station, None, "1.0")
        for at, unit, station, result, item in attempts
    ]
    return normalize(rows_source(spark, rows))


def test_streak_runs_on_over_days(spark):
    events = log(
        spark,
        [
            ("20250801100000", "U0", "TOP42", "PASS", None),
            ("20250801235900", "U1", "TOP42", "FAIL", "a"),
            ("20250803000100", "U2", "TOP42", "FAIL", "a"),
            ("20250803000200", "U2", "TOP42", "FAIL", "a"),
            ("20250805000100", "U3", "TOP42", "FAIL", "a"),
            ("20250805000200", "U4", "TOP42", None, None),
            ("20250805000300", "U5", "TOP42", "FAIL", "a"),
        ],
    )
    (streak,) = sf.fixture_failure_streaks(events).collect()
    assert (streak["fixture"], streak["attempts"], streak["units"]) == ("10.0.0.1_J1", 4, 3)
    assert (streak["started_at"].day, streak["ended_at"].day) == (1, 5)


def test_flow_pairs_attempts_over_days_and_skips_repeats(spark):
    events = log(
        spark,
        [
            ("20250801235930", "U1", "TOP10", "PASS", None),
            ("20250801235930", "U1", "TOP10", "PASS", None),
            ("20250802000030", "U1", "TOP20", "FAIL", "a"),
            ("20250804000030", "U1", "TOP20", "PASS", None),
            ("20250804020030", "U1", "TOP10", "PASS", None),
        ],
    )
    moves = {(r["from_station"], r["to_station"]): r for r in sf.station_flow(events).collect()}
    assert set(moves) == {("TOP10", "TOP20"), ("TOP20", "TOP10")}
    assert (moves["TOP10", "TOP20"]["mean_wait_s"], moves["TOP10", "TOP20"]["long_waits"]) == (60.0, 0)
    assert (moves["TOP20", "TOP10"]["mean_wait_s"], moves["TOP20", "TOP10"]["long_waits"]) == (7200.0, 1)


def test_items_of_one_row_are_taken_apart(spark):
    events = log(
        spark,
        [
            ("20250801100000", "U1", "TOP42", "FAIL", "a;b;;a"),
            ("20250801100100", "U1", "TOP42", "FAIL", "a"),
            ("20250801100200", "U2", "TOP42", "FAIL", "a"),
            ("20250801100300", "U3", "TOP42", "PASS", "b"),
        ],
    )
    rows = [tuple(r)[1:5] for r in sf.defect_item_pareto(events).orderBy("rank").collect()]
    assert rows == [("a", 1, 3, 2), ("b", 2, 1, 1)]
