"""Validity-window plans agree with checking each receipt one by one on made-up events."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.plans import offers, uplift

# Made-up events over two customers, two offers and a few hours, with purchases.
event_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b"]),
        st.sampled_from(["offer received", "offer completed", "offer viewed", "transaction"]),
        st.sampled_from(["0", "10", "24", "30", "48", "49", "100"]),
        st.sampled_from(["o1", "o2"]),
        st.sampled_from([1.25, 3.0, 10.5]),
    ),
    max_size=25,
)

EVENTS = "customer_id string, event string, time string, offer_id string, amount double, reward int"
CATALOG = "offer_id string, channel string, offer_type string, difficulty int, reward int, duration int, channels string"
# Made-up catalog: o1 valid one day, o2 valid two days and informational.
CATALOG_ROWS = [
    ("o1", "web", "BOGO", 5, 5, 1, "['web']"),
    ("o2", "web", "INFORMATIONAL", 0, 0, 2, "['web']"),
]
DAYS = {"o1": 1, "o2": 2}


def _frames(spark, rows):
    events = [
        (c, e, t, None if e == "transaction" else o, amount if e == "transaction" else None, None)
        for c, e, t, o, amount in rows
    ]
    return spark.createDataFrame(events, EVENTS), spark.createDataFrame(CATALOG_ROWS, CATALOG)


def _receipts(rows):
    return [(c, o, float(t)) for c, e, t, o, _ in rows if e == "offer received"]


@settings(max_examples=25, deadline=None)
@given(event_rows)
def test_completion_within_duration(spark, rows):
    events, catalog = _frames(spark, rows)
    got = {r["offer_id"]: (r["receipts"], r["completed_in_time"]) for r in offers.completion_within_duration(events, catalog).collect()}
    want = {}
    for c, o, t in _receipts(rows):
        done = any(
            e == "offer completed" and c2 == c and o2 == o and t <= float(t2) <= t + 24 * DAYS[o]
            for c2, e, t2, o2, _ in rows
        )
        n, k = want.get(o, (0, 0))
        want[o] = (n + 1, k + int(done))
    assert got == want


@settings(max_examples=25, deadline=None)
@given(event_rows)
def test_spend_inside_validity_windows(spark, rows):
    events, catalog = _frames(spark, rows)
    got = {
        r["offer_id"]: (r["receipts"], r["completed_receipts"], r["window_spend"])
        for r in uplift.reward_cost_per_completion(events, catalog).collect()
    }
    # The plans take cleaned events as given, so every purchase row counts.
    bought = [(c, t, amount) for c, e, t, _, amount in rows if e == "transaction"]
    want = {o: (0, 0, Decimal("0.00")) for o in DAYS}
    for c, o, t in _receipts(rows):
        until = t + 24 * DAYS[o]
        done = any(
            e == "offer completed" and c2 == c and o2 == o and t <= float(t2) <= until for c2, e, t2, o2, _ in rows
        )
        spent = sum((Decimal(str(a)) for c2, t2, a in bought if c2 == c and t <= float(t2) <= until), Decimal("0"))
        n, k, s = want[o]
        want[o] = (n + 1, k + int(done), s + (spent if done else 0))
    assert {o: (n, k, Decimal(s).quantize(Decimal("0.01"))) for o, (n, k, s) in got.items()} == {
        o: (n, k, s.quantize(Decimal("0.01"))) for o, (n, k, s) in want.items()
    }


@settings(max_examples=25, deadline=None)
@given(event_rows)
def test_offer_influenced_spend(spark, rows):
    events, catalog = _frames(spark, rows)
    got = {
        r["influenced"]: (r["purchases"], r["customers"], Decimal(r["spend"]).quantize(Decimal("0.01")))
        for r in offers.offer_influenced_spend(events, catalog).collect()
    }
    windows = [(c, t, t + 24 * DAYS[o]) for c, o, t in _receipts(rows)]
    want = {}
    for c, e, t, _, amount in rows:
        if e != "transaction":
            continue
        p = float(t)
        flag = any(c2 == c and start <= p <= end for c2, start, end in windows)
        n, who, s = want.get(flag, (0, set(), Decimal("0")))
        want[flag] = (n + 1, who | {c}, s + Decimal(str(amount)))
    assert got == {k: (n, len(who), s.quantize(Decimal("0.01"))) for k, (n, who, s) in want.items()}


@settings(max_examples=25, deadline=None)
@given(event_rows)
def test_time_to_view(spark, rows):
    events, catalog = _frames(spark, rows)
    got = {
        r["channel"]: (r["receipts"], r["viewed_receipts"], r["avg_hours_to_view"])
        for r in offers.time_to_view_by_channel(events, catalog).collect()
    }
    gaps, receipts = [], 0
    for c, o, t in _receipts(rows):
        receipts += 1
        views = [float(t2) for c2, e, t2, o2, _ in rows if e == "offer viewed" and (c2, o2) == (c, o) and float(t2) >= t]
        if views:
            gaps.append(min(views) - t)
    if not receipts:
        assert got == {}
        return
    (channel,) = got
    n, viewed, mean = got[channel]
    assert (channel, n, viewed) == ("web", receipts, len(gaps))
    assert (mean is None and not gaps) or abs(mean - sum(gaps) / len(gaps)) < 1e-9


@settings(max_examples=25, deadline=None)
@given(event_rows)
def test_offer_attribution(spark, rows):
    events, catalog = _frames(spark, rows)
    got = {
        (r["customer_id"], r["offer_id"], r["completed_time"]): (r["received_time"], r["viewed"], r["in_window"])
        for r in offers.offer_attribution(events, catalog).collect()
    }
    want = {}
    for c, e, t, o, _ in rows:
        if e != "offer completed":
            continue
        tc = float(t)
        before = [float(t2) for c2, e2, t2, o2, _ in rows if e2 == "offer received" and (c2, o2) == (c, o) and float(t2) <= tc]
        received = max(before) if before else None
        viewed = received is not None and any(
            e2 == "offer viewed" and (c2, o2) == (c, o) and received <= float(t2) <= tc for c2, e2, t2, o2, _ in rows
        )
        in_window = received is not None and tc <= received + 24 * DAYS[o]
        want[(c, o, tc)] = (received, viewed, in_window)
    assert got == want
