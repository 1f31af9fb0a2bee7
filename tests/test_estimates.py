"""Approximate statistics and the fare model, checked against exact answers computed by brute force."""

import statistics
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tarmac.plans import landing_reports as LR
from tarmac.plans import log_reports as LOG
from tarmac.sources import tables as T


def _codes(d):
    return d.select(F.trim(F.translate("ORIGIN_AIRPORT_CITY_CODE", "\u00a0", " ")).alias("o"),
                    F.trim(F.translate("DESTINATION_AIRPORT_CITY_CODE", "\u00a0", " ")).alias("d"), "FARE_AMOUNT")


def test_route_fare_quantiles_are_within_rank_error(spark, tables):
    fares = defaultdict(list)
    for r in _codes(LR.details(spark, tables)).collect():
        if r.FARE_AMOUNT is not None:
            fares[(r.o, r.d)].append(r.FARE_AMOUNT)
    got = {(r.origin, r.destination): r for r in LR.approx_route_fare_quantiles(spark, tables).collect()}
    assert set(got) == set(fares)
    for route, values in fares.items():
        values.sort()
        n = len(values)
        row = got[route]
        assert row.fares == n
        for p, est in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r / n - p) for r in ranks) <= 0.01 + 1 / n, (route, p)


def test_distinct_tickets_within_five_percent(spark, tables):
    d = LR.details(spark, tables)
    exact = {(r.carrier, r.month): (r.coupons, r.tickets) for r in d.groupBy(
        F.trim(F.translate("TICKETING_CARRIER_VALIDATING_SUPP_CODE", "\u00a0", " ")).alias("carrier"),
        F.col("445_MONTH").alias("month")).agg(
        F.count(F.lit(1)).alias("coupons"),
        F.countDistinct(F.trim(F.translate("TICKET_ID", "\u00a0", " "))).alias("tickets")).collect()}
    got = {(r.carrier, r.month): r for r in LR.approx_distinct_tickets_per_carrier(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, (coupons, tickets) in exact.items():
        assert got[key].coupons == coupons
        assert abs(got[key].tickets - tickets) <= 0.05 * tickets


def test_heavy_hitters_keep_big_keys_and_drop_small_ones(spark, tables):
    log = T.message_log(spark, tables).select("topic", "key").collect()
    totals = Counter(r.topic for r in log)
    counts = Counter((r.topic, bytes(r.key)) for r in log if r.key is not None)
    got = {(r.topic, bytes(r.key)): r.messages for r in LOG.heavy_hitter_keys(spark, tables).collect()}
    for (topic, key), n in counts.items():
        share = n / totals[topic]
        if share >= 0.02:
            assert (topic, key) in got
        if share < 0.01:
            assert (topic, key) not in got
    for (topic, key), estimate in got.items():
        assert abs(estimate - counts[(topic, key)]) <= 0.001 * totals[topic]


def test_fare_model_beats_the_training_median_on_later_sales(spark, tables):
    details = LR.details(spark, tables).select("source", "line_number", "FARE_AMOUNT", "DATE_OF_ISSUE").where(
        "FARE_AMOUNT > 0")
    train = [r.FARE_AMOUNT for r in details.where("DATE_OF_ISSUE < date'2026-03-01'").collect()]
    scored = LR.fare_estimate_model(spark, tables).join(details, ["source", "line_number"]).collect()
    later = details.where("DATE_OF_ISSUE >= date'2026-03-01'").count()
    assert len(scored) == later > 0
    assert all(r.predicted_fare > 0 for r in scored)
    median = statistics.median(train)
    model = statistics.median(abs(r.predicted_fare - r.FARE_AMOUNT) / r.FARE_AMOUNT for r in scored)
    baseline = statistics.median(abs(median - r.FARE_AMOUNT) / r.FARE_AMOUNT for r in scored)
    assert model <= 0.6 * baseline
