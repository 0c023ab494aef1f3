"""Receipt-to-completion pairing by running windows agrees with listing every pair."""

from hypothesis import example, given, settings
from hypothesis import strategies as st

from offerlake.operators.pairing import completion_pairs, mean_gap, offer_steps
from offerlake.plans import sketches

# Made-up cleaned events: few keys and hours, so repeats and ties are common.
event_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.sampled_from(["offer received", "offer completed", "offer viewed"]),
        st.sampled_from(["0", "1", "2", "5", "5.0", " 7 ", "x", None]),
        st.sampled_from(["o1", "o2", None]),
    ),
    min_size=0,
    max_size=30,
)

SCHEMA = "customer_id string, event string, time string, offer_id string, amount double, reward int"


def _hour(text):
    try:
        return float(text.strip()) if text is not None else None
    except ValueError:
        return None


def _brute_force(rows):
    timed = [(c, e, _hour(t), o) for c, e, t, o in rows if c is not None and o is not None and _hour(t) is not None]
    receipts = [(c, o, t) for c, e, t, o in timed if e == "offer received"]
    completions = [(c, o, t) for c, e, t, o in timed if e == "offer completed"]
    every = [tc - tr for c, o, tc in completions for c2, o2, tr in receipts if (c, o) == (c2, o2) and tr <= tc]
    latest = []
    for c, o, tc in completions:
        before = [tr for c2, o2, tr in receipts if (c, o) == (c2, o2) and tr <= tc]
        if before:
            latest.append(tc - max(before))
    return every, latest


def _mean(values):
    return sum(values) / len(values) if values else None


@settings(max_examples=20, deadline=None)
@given(event_rows)
def test_pairing_matches_listing_pairs(spark, rows):
    events = spark.createDataFrame([(c, e, t, o, None, None) for c, e, t, o in rows], SCHEMA)
    every, latest = _brute_force(rows)
    for pairing, gaps in (("all", every), ("latest", latest)):
        got = mean_gap(completion_pairs(events, pairing)).collect()[0]
        assert got["pairs"] == len(gaps)
        if gaps:
            assert abs(got["avg_time_to_complete"] - _mean(gaps)) < 1e-9
        else:
            assert got["avg_time_to_complete"] is None


@settings(max_examples=10, deadline=None)
@given(event_rows)
# All steps at one hour: the span of times is 0, so every grid point is the same gap.
@example([("b", "offer received", "1", "o2"), ("b", "offer completed", "1", "o2")])
def test_gap_quantiles_have_the_right_ranks(spark, rows):
    events = spark.createDataFrame([(c, e, t, o, None, None) for c, e, t, o in rows], SCHEMA)
    every, _ = _brute_force(rows)
    n, values = sketches.gap_quantiles(offer_steps(events), (0.25, 0.5, 0.9), rank_tolerance=0.0)
    assert n == len(every)
    ordered = sorted(every)
    for q, v in zip((0.25, 0.5, 0.9), values):
        if not ordered:
            assert v is None
            continue
        positions = [i + 1 for i, g in enumerate(ordered) if g == v]
        assert positions and min(abs(p - q * n) for p in positions) <= 1.0
