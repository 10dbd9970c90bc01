"""Product reports compared with plain loops over the same events."""

import datetime as dt
from collections import Counter, defaultdict

import brute
import pytest
from helpers import as_bag, load_rows, norm, product_names, spark_bag

from clickflow.plans import demand

MINUTES = dt.timedelta(minutes=1)


@pytest.fixture
def events(tables):
    """Distinct ``(user, time, product)``, sorted."""
    rows = brute.decode(load_rows(tables, "messages"))
    keys = {(r["user_id"], norm(r["event_timestamp"]), r["product_id"]) for r in rows}
    return sorted(k for k in keys if None not in k and k[0] != 1)


def floor_time(time, minutes):
    return time - (time - dt.datetime(1970, 1, 1)) % (minutes * MINUTES)


def test_next_products(spark, tables, events):
    moves = defaultdict(list)
    for (user, time, product), (next_user, next_time, next_product) in zip(events, events[1:]):
        if user == next_user and product != next_product and next_time - time < 30 * MINUTES:
            moves[product, next_product].append(user)
    following = defaultdict(list)
    for (product, after), users in moves.items():
        following[product].append((-len(users), after, len(set(users))))
    names = product_names(tables)
    want = [
        (product, rank, after, names.get(after), -moved, users)
        for product, links in following.items() for rank, (moved, after, users) in enumerate(sorted(links)[:10], 1)
    ]
    assert want and spark_bag(demand.next_products(spark, tables)) == as_bag(want)


def test_trending_products(spark, tables, events):
    users = Counter((p, w) for p, w, _ in {(p, floor_time(t, 10), u) for u, t, p in events})
    rising = defaultdict(list)
    for (product, window), n in users.items():
        past = sum(users[product, window - i * 10 * MINUTES] for i in range(1, 7))
        if 6 * n > past:
            rising[window].append((past - 6 * n, product, n, past))
    names = product_names(tables)
    want = [
        (window, rank, product, names.get(product), n, past / 6, -rise / 6)
        for window, found in rising.items() for rank, (rise, product, n, past) in enumerate(sorted(found)[:10], 1)
    ]
    assert want and spark_bag(demand.trending_products(spark, tables)) == as_bag(want)


def test_visitor_reach(spark, tables, events):
    hours = defaultdict(set)
    for user, time, product in events:
        hours[product, floor_time(time, 60)].add(user)
    found = {(r.product_id, norm(r.hour_start)): (r.visitors, r.visitors_to_date) for r in demand.visitor_reach(spark, tables).collect()}
    assert found.keys() == hours.keys()
    for (product, hour), users in hours.items():
        to_date = set().union(*(u for (p, h), u in hours.items() if p == product and h <= hour))
        for got, exact in zip(found[product, hour], (len(users), len(to_date))):
            assert abs(got - exact) <= max(2, 0.1 * exact)
