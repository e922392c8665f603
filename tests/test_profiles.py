from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from eventloom import schemas
from eventloom.operators import normalize as N
from eventloom.operators import profiles as P

BASE = dt.datetime(2026, 3, 1, 10, 0, 0)


def billing_text(t: dt.datetime) -> str:
    hour = t.hour % 12 or 12
    return f"{t.strftime('%B')} {t.day}, {t.year}, {hour}:{t.minute:02d} {'PM' if t.hour >= 12 else 'AM'}"


def frames(spark, events):
    """events: (kind, user, minute_offset_seconds, name, product, total, reason)."""
    sub, ana = [], []
    for i, (kind, user, secs, name, product, total, reason) in enumerate(events):
        t = BASE + dt.timedelta(seconds=secs)
        if kind == "b":
            sub.append(("file.csv", i, user, "pid-" + user, name, billing_text(t), None,
                        None if total is None else str(total), reason, product))
        else:
            micros = int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
            rec = {"event_timestamp": micros, "event_name": name, "user_id": user, "platform": "IOS",
                   "geo": {"city": "C", "region": "R", "country": "X"}, "app_info": {"version": f"1.{i}"},
                   "device": {"mobile_model_name": "M", "mobile_marketing_name": "K",
                              "operating_system_version": "17"},
                   "user_first_touch_timestamp": str(micros)}
            ana.append(("a.zip", "events_000.json", i, json.dumps(rec)))
    rows = spark.createDataFrame(sub, schemas.SUBSCRIPTION_ROWS)
    recs = spark.createDataFrame(ana, schemas.ANALYTICS_RECORDS)
    return rows, recs


def build(spark, events):
    rows, recs = frames(spark, events)
    out = P.build_profiles(N.normalize_subscription(rows), N.valid_analytics(recs)).collect()
    return {r.user_id: (r.state, r.profile_total_revenue_usd, r.cancellation_reason) for r in out}


def create(secs=0):
    return ("a", "u", secs, "first_open", None, None, None)


def started(secs, product="p", total=10):
    return ("b", "u", secs, "subscription_started", product, total, None)


def renewed(secs, total=20):
    return ("b", "u", secs, "subscription_renewed", None, total, None)


def cancelled(secs, reason="r"):
    return ("b", "u", secs, "subscription_cancelled", None, None, reason)


def expired(secs):
    return ("b", "u", secs, "subscription_expired", None, None, None)


def purchase(secs, product="q", total=5):
    return ("b", "u", secs, "non_subscription_purchase", product, total, None)


D = Decimal


def test_profile_rules(spark):
    cases = [
        ([create()], (None, None, None)),
        ([create(), started(60), renewed(120)], ("p", D(20), None)),
        ([create(), started(60), cancelled(120)], ("Cancelled", D(10), "r")),
        ([create(), started(60), expired(120), renewed(180)], ("Expired", D(20), None)),
        ([create(), cancelled(60), purchase(120)], ("q", D(5), "r")),
        ([create(), started(60), renewed(120, None)], ("p", None, None)),
        ([started(0), create(60)], (None, None, None)),
        ([create(10), started(0)], ("p", D(10), None)),
        ([create(), started(60), create(120)], ("p", D(10), None)),
        ([create(), ("b", "u", 60, "Subscription_Started", "z", 9, None)], (None, None, None)),
    ]
    for events, expected in cases:
        assert build(spark, events) == {"u": expected}, events
    assert build(spark, [started(0)]) == {}


def replay(events):
    """Apply events one at a time, in event order, as single-row updates would."""
    def order(e):
        i, (kind, user, secs, name, product, total, reason) = e
        t = BASE + dt.timedelta(seconds=secs)
        if kind == "b":
            t = t.replace(second=0)
            return (t, "file.csv", "", i)
        return (t, "a.zip", "events_000.json", i)

    ordered = sorted(enumerate(events), key=order)
    created = {}
    for e in ordered:
        i, (kind, user, secs, name, *_rest) = e
        if name in schemas.CREATION_EVENTS and user not in created:
            created[user] = order(e)[0].replace(second=0)
    profiles = {u: [None, None, None] for u in created}
    for e in ordered:
        i, (kind, user, secs, name, product, total, reason) = e
        if kind == "a":
            # Analytics events carry no product, amount or reason.
            product = total = reason = None
        if user not in profiles or order(e)[0] < created[user]:
            continue
        p = profiles[user]
        tot = None if total is None else D(total)
        if name in schemas.PURCHASE_EVENTS:
            p[0], p[1] = product, tot
        elif name == schemas.RENEWAL_EVENT:
            p[1] = tot
        elif name == schemas.CANCELLATION_EVENT:
            p[0], p[2] = "Cancelled", reason
        elif name == schemas.EXPIRY_EVENT:
            p[0] = "Expired"
    return {u: tuple(v) for u, v in profiles.items()}


event_strategy = st.tuples(
    st.sampled_from(["a", "b"]),
    st.sampled_from(["u1", "u2"]),
    st.integers(0, 600),
    st.sampled_from(["first_open", "first_event", "subscription_started", "non_subscription_purchase",
                     "subscription_renewed", "subscription_cancelled", "subscription_expired", "screen_view"]),
    st.sampled_from(["p1", "p2", None]),
    st.sampled_from([None, 3, 7]),
    st.sampled_from([None, "r1", "r2"]),
)


@settings(max_examples=12, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(event_strategy, min_size=1, max_size=12))
def test_aggregate_equals_sequential_replay(spark, events):
    # Creation events only come from the analytics feed in this property.
    events = [e for e in events if not (e[0] == "b" and e[3] in schemas.CREATION_EVENTS)]
    if not events:
        return
    assert build(spark, events) == replay(events)


def test_duplicated_and_reordered_events_leave_profiles_unchanged(spark):
    events = [create(), started(60), renewed(120), cancelled(180), purchase(240, "q", 3)]
    once = build(spark, events)
    assert build(spark, list(reversed(events)) + events) == once
