"""Prices, trends and staleness over snapshots, on records made up for the tests."""

import json
import random
import statistics
from datetime import date, datetime

from homesift.operators.history import (PRICE_FIELDS, daily_prices, last_seen, locality_trends, median_days_online, price_changes,
                                        staleness)
from homesift.operators.medians import group_medians
from homesift.operators.records import object_records

OCT = lambda day: date(2026, 10, day)


def prices(spark, rows):
    """Daily prices from rows of site, day, position and record."""
    raw = spark.createDataFrame([(site, OCT(day), pos, json.dumps({"site_name": site} | record)) for site, day, pos, record in rows],
                                "site_name string, snapshot_date date, pos long, record string")
    return daily_prices(object_records(raw, PRICE_FIELDS))


def test_price_changes(spark):
    olx = lambda price: {"url": "/x-iid-5", "price": price}
    rows = [("olx", 1, 1, olx("₹ 1,000")), ("olx", 1, 9, olx("ask")), ("olx", 1, 4, olx("₹ 2,000")), ("olx", 1, 4, olx("₹ 2,000")),
            ("olx", 2, 1, olx(None)), ("olx", 3, 1, olx("0")), ("olx", 4, 1, olx("2000")), ("olx", 8, 1, olx(3000)), ("olx", 9, 1, olx(1500)),
            ("olx", 10, 1, {"url": "/x-iid-5", "price": 7, "site_name": "housing"}),  # says it is another site's
            ("squareyards", 1, 1, {"url": "/a", "price": 5}), ("squareyards", 2, 1, {"url": "/a", "description": "now 2 k"}),
            ("squareyards", 3, 1, {"url": "/a", "price": 0, "description": "now 9 k"}),  # a price of 0 is none
            ("proptiger", 1, 1, {"url": "/b-7", "price": "1.5 Cr"}), ("proptiger", 2, 1, {"url": "/b-7", "price": "30 Lac"})]
    found = sorted(map(tuple, price_changes(prices(spark, rows)).collect()))
    assert found == [("olx", "5", OCT(8), 2000.0, 3000.0, 50.0), ("olx", "5", OCT(9), 3000.0, 1500.0, -50.0),
                     ("proptiger", "7", OCT(2), 15e6, 3e6, -80.0), ("squareyards", "a", OCT(2), 5.0, 2000.0, 39900.0)]


def test_trends_take_the_last_price_of_a_week(spark):
    rows = [("housing", day, 1, {"url": f"/{key}", "price": price}) for key, day, price in
            [("a", 5, 100), ("a", 11, 300), ("a", 12, 500), ("b", 6, 700), ("c", 7, 900), ("gone", 7, 1)]]  # 5 October is a Monday
    stored = spark.createDataFrame([("housing", "a", "X", 10.0), ("housing", "b", "X", 10.0), ("housing", "c", "x ", 10.0), ("housing", "a", None, 10.0),
                                    ("olx", "a", "X", 10.0), ("housing", "c", "X", float("inf")), ("housing", "c", "X", 0.0), ("housing", "c", "X", None)],
                                   "source_site string, listing_id string, locality string, area_sqft double")
    found = sorted(map(tuple, locality_trends(prices(spark, rows), stored).collect()))
    assert found == [("X", OCT(5), 2, 50.0), ("X", OCT(12), 1, 50.0), ("x ", OCT(5), 1, 90.0)]


def test_medians_equal_sorting(spark):
    choose = random.Random(6)
    groups = {k: [choose.choice([choose.uniform(0.001, 1e9), 5.0, 7.25]) for _ in range(choose.choice([1, 2, 3, 10, 501]))] for k in range(60)}
    groups[60] = [float(k) for k in range(20_000)][1:]
    rows = spark.createDataFrame([(k, "g", v) for k, values in groups.items() for v in values], "k int, g string, v double")
    found = {r.k: (r.n, r.median) for r in group_medians(rows, ["k", "g"], "v").collect()}
    assert found == {k: (len(values), statistics.median(values)) for k, values in groups.items()}


def test_staleness_counts_runs_not_days(spark):
    days = [1, 2, 3, 10, 11, 12, 13, 14]  # the site was down from the 4th to the 9th
    raw = spark.createDataFrame([("s", OCT(d)) for d in days] * 2, "site_name string, snapshot_date date")
    listings = {"outage": ([3], 5), "stale": ([1, 2], 6), "returned": ([1, 14], 0), "today": ([14], 0), "never": ([], 5), "old": ([], 8), "later": ([], 0)}
    merged = {"never": datetime(2026, 10, 5, 23), "old": datetime(2026, 9, 1), "later": datetime(2026, 12, 1)}
    stored = spark.createDataFrame([(k, "s", name, merged.get(name, datetime(2026, 10, 14))) for k, name in enumerate(listings)] + [(99, "silent", "x", merged["old"])],
                                   "id long, source_site string, listing_id string, consolidated_at_utc timestamp")
    seen = spark.createDataFrame([("s", name, OCT(d)) for name, (own, _) in listings.items() for d in own * 2] + [(None, None, OCT(1))],
                                 "source_site string, listing_key string, snapshot_date date")
    found = {r.id: (r.missed_runs, r.status) for r in staleness(stored, last_seen(seen), raw).collect()}
    assert found == {k: (missed, "stale" if missed > 5 else "active") for k, (_, missed) in enumerate(listings.values())} | {99: (0, "active")}


def test_time_on_market_counts_listings_still_online(spark):
    # Days online and whether the listing is gone. In "b", 1/4 go after 2 days, and then half of the two left after 6.
    stays = {"a": [(1, True), (3, True), (5, True), (9, True)], "b": [(2, True), (4, False), (6, True), (8, False)], "c": [(0, False), (7, False)], "d": [(0, True)], None: [(1, True)]}
    rows = [(place, days, gone) for place, own in stays.items() for days, gone in own] + [("a", -1, True)]
    stored = spark.createDataFrame([(k, place, datetime(2026, 10, 10, 23)) for k, (place, _, _) in enumerate(rows)], "id long, locality string, scraped_at_utc timestamp")
    stale = spark.createDataFrame([(k, OCT(10 + days), "stale" if gone else "active") for k, (_, days, gone) in enumerate(rows)], "id long, last_seen date, status string")
    found = sorted(map(tuple, median_days_online(stored, stale).collect()))
    assert found == [("a", 4, 4, 3), ("b", 4, 2, 6), ("c", 2, 0, None), ("d", 1, 1, 0)]
