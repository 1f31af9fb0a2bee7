"""Hourly lag timeline and agency refund scoring on small hand-built tables with edge cases."""

import datetime as dt
import statistics

from pyspark.sql import functions as F

from tarmac.operators import messages as M
from tarmac.operators import sales as S

UTC = dt.timezone.utc


def _ts(h, m=0, s=0):
    return dt.datetime(2026, 3, 1, h, m, s, tzinfo=UTC)


def test_lag_timeline_as_of_rules(spark):
    log = spark.createDataFrame([
        ("t", 0, 10, _ts(0, 5)), ("t", 0, 11, _ts(0, 50)),
        ("t", 0, 12, _ts(2, 10)),                      # hour 1 has no messages
        ("t", 0, 9, _ts(3, 0)),                        # a late, lower offset: log end keeps the earlier maximum
        ("t", 1, 100, _ts(0, 1)),
    ], "topic string, partition int, offset long, timestamp timestamp")
    committed = spark.createDataFrame([
        ("t", 0, 5, _ts(0, 30)),
        ("t", 0, 7, _ts(1, 0)),                        # exactly at the end of hour 0: counts from hour 1 on
        ("t", 0, 6, _ts(2, 15)), ("t", 0, 8, _ts(2, 15)),  # tie on ts: the higher offset wins
        ("t", 0, 99, None),                            # NULL ts never counts
        ("u", 0, 1, _ts(0, 0)),                        # another topic
    ], "topic string, partitions int, offset long, ts timestamp")
    target = spark.createDataFrame([("t", 0, 12, _ts(2, 59, 59))], "topic string, partitions int, offset long, ts timestamp")
    got = {(r.partition, r.hour.hour): r for r in M.lag_timeline(log, committed, target).collect()}
    assert sorted(got) == [(0, 0), (0, 2), (0, 3), (1, 0)]
    h0, h2, h3, p1 = got[(0, 0)], got[(0, 2)], got[(0, 3)], got[(1, 0)]
    assert (h0.messages, h0.log_end, h0.committed, h0.target, h0.uncommitted, h0.unarchived_target) == (2, 12, 5, None, 7, None)
    assert (h2.log_end, h2.committed, h2.target, h2.uncommitted, h2.unarchived_target) == (13, 8, 12, 5, 4)
    assert (h3.log_end, h3.committed, h3.target) == (13, 8, 12)
    assert (p1.log_end, p1.committed, p1.uncommitted) == (101, None, 101)


def test_agency_refund_scores_against_peers(spark):
    rows = []
    # Made-up agencies: A..E with 20 coupons in month 1, F with too few coupons to be a peer.
    refunds = {"A": 1, "B": 2, "C": 1, "D": 2, "E": 19}
    for agency, r in refunds.items():
        rows += [(agency, 1, "-" if i < r else "+", "") for i in range(20)]
    rows += [("F", 1, "-", "X1") for _ in range(3)]
    rows += [("A", None, "-", "") for _ in range(20)]
    df = spark.createDataFrame(rows, "AGENCY_CODE_NUMBER string, `445_MONTH` int, SIGN_OF_THE_VALUE_AMOUNTS string, "
                                     "ORIGINAL_TICKET_ID string")
    got = {(r.agency, r.month): r for r in S.agency_refund_outliers(df, min_coupons=20, z_limit=1.5).collect()}
    shares = [r / 20 for r in refunds.values()]
    mean, sd = statistics.fmean(shares), statistics.pstdev(shares)
    e = got[("E", 1)]
    assert e.peer_agencies == 5 and abs(e.peer_mean_share - mean) < 1e-12
    assert abs(e.z - (19 / 20 - mean) / sd) < 1e-9 and e.flagged
    assert not got[("A", 1)].flagged
    f = got[("F", 1)]
    assert (f.coupons, f.refund_coupons, f.exchange_coupons, f.z, f.flagged) == (3, 3, 3, None, False)
    lone = got[("A", None)]
    assert (lone.peer_agencies, lone.z, lone.flagged) == (1, None, False)


def test_fare_outliers_match_brute_force(spark):
    # Made-up fares: route AAA-BBB has 40 ordinary fares and two extreme ones; CCC-DDD has too few fares.
    fares = [100.0 + (i % 7) for i in range(40)] + [900.0, 5.0]
    rows = [("f", i, "AAA", "BBB", f) for i, f in enumerate(fares)]
    rows += [("f", 100 + i, "CCC", "DDD", 10.0 if i else 5000.0) for i in range(10)]
    rows += [("f", 200, "AAA", "BBB", None)]
    df = spark.createDataFrame(rows, "source string, line_number long, ORIGIN_AIRPORT_CITY_CODE string, "
                                     "DESTINATION_AIRPORT_CITY_CODE string, FARE_AMOUNT double")
    got = {r.line_number: r.z for r in S.fare_outliers(df).collect()}
    mean, sd = statistics.fmean(fares), statistics.pstdev(fares)
    expected = {i: (f - mean) / sd for i, f in enumerate(fares) if abs((f - mean) / sd) > 3}
    assert set(got) == set(expected) and set(expected) == {40}
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in expected)


def test_exchange_value_uses_last_arrived_coupon(spark):
    # Made-up coupons: a restated original, padded codes, a missing original, a refund and an arrival tie.
    t0, t1 = _ts(1), _ts(2)
    arrivals = spark.createDataFrame([("a", t0), ("b", t1), ("c", t0), ("d", t0)], "source string, modified_at timestamp")
    rows = [
        ("a", 1, "O1", 1, 100.0, "I", ""), ("a", 2, "O1", 2, 50.0, "I", ""), ("a", 3, "O1", 1, 100.0, "I", ""),
        ("b", 1, "O1", 2, 60.0, "I", None),
        ("a", 4, "N1", 1, 200.0, "E", "O1"),
        ("a", 5, "N2", 1, 70.0, "E", "O2"),
        ("a", 6, "R1", 1, 10.0, "R", "O1"),
        ("a", 7, "N3", 1, 160.0, " E", "O1  "),
        ("a", 8, "N4", 1, None, "E", "O1"),
        ("c", 1, "T", 1, 10.0, "I", ""), ("d", 1, "T", 1, 20.0, "I", ""),
        ("c", 2, "N5", 1, 15.0, "E", "T"),
    ]
    details = spark.createDataFrame(rows, "source string, line_number long, TICKET_ID string, COUPON_NUMBER int, "
                                          "TICKET_DOCUMENT_AMOUNT double, TRANSACTION_CODE string, "
                                          "ORIGINAL_TICKET_ID string")
    got = {r.TICKET_ID: r for r in S.exchange_value_reconciliation(details, arrivals).collect()}
    assert set(got) == {"N1", "N2", "N3", "N4", "N5"}
    summary = {k: (r.ORIGINAL_TICKET_ID, r.original_found, r.original_coupons,
                   None if r.value_change is None else float(r.value_change), r.outcome) for k, r in got.items()}
    assert summary == {
        "N1": ("O1", True, 2, 40.0, "created"),
        "N2": ("O2", False, None, None, None),
        "N3": ("O1", True, 2, 0.0, "even"),
        "N4": ("O1", True, 2, None, None),
        "N5": ("T", True, 1, -5.0, "lost"),
    }


def test_booking_lead_time_windows_and_boundaries(spark):
    # Made-up coupons with leads on each window boundary, a flight before issue and missing dates.
    issue = dt.date(2026, 1, 10)
    leads = [0, 7, 8, 30, 31, 90, 91, -2]
    rows = [("AA", issue, issue + dt.timedelta(days=n)) for n in leads]
    rows += [("AA", issue, None), ("AA", None, issue), (" AA ", dt.date(2026, 2, 1), dt.date(2026, 2, 3))]
    details = spark.createDataFrame(rows, "TICKETING_CARRIER_VALIDATING_SUPP_CODE string, DATE_OF_ISSUE date, "
                                          "FLIGHT_DATE date")
    got = {(r.carrier, r.issue_month): r for r in S.booking_lead_time(details).collect()}
    assert set(got) == {("AA", "2026-01"), ("AA", None), ("AA", "2026-02")}
    jan = got[("AA", "2026-01")]
    assert (jan.coupons, jan.dated_coupons, jan.flown_before_issue) == (9, 8, 1)
    assert (jan.within_7_days, jan.within_30_days, jan.within_90_days, jan.beyond_90_days) == (2, 2, 2, 1)
    assert (jan.min_lead_days, jan.max_lead_days) == (-2, 91)
    assert abs(jan.mean_lead_days - statistics.fmean(leads)) < 1e-9
    undated = got[("AA", None)]
    assert (undated.coupons, undated.dated_coupons, undated.mean_lead_days) == (1, 0, None)
    assert got[("AA", "2026-02")].within_7_days == 1


def test_route_carrier_share_ranks_and_ties(spark):
    # Made-up coupons: a tie on coupons between two carriers, a blank carrier and a route without fares.
    rows = [("AAA", "BBB", "XX", 10.0), ("AAA", "BBB", "XX", 30.0), ("AAA", "BBB", "YY", 40.0),
            ("AAA", "BBB", "YY", None), ("AAA", "BBB", "ZZ", 20.0), ("AAA", "BBB", "   ", 0.0),
            ("CCC", "DDD", "XX", None)]
    details = spark.createDataFrame(rows, "ORIGIN_AIRPORT_CITY_CODE string, DESTINATION_AIRPORT_CITY_CODE string, "
                                          "CARRIER_CODE string, FARE_AMOUNT double")
    got = {(r.origin, r.carrier): r for r in S.route_carrier_share(details).collect()}
    ab = {c: (r.rank, r.coupons, r.route_coupons, r.coupon_share, r.fare_share)
          for (o, c), r in got.items() if o == "AAA"}
    assert ab == {"XX": (1, 2, 6, 2 / 6, 40 / 100), "YY": (2, 2, 6, 2 / 6, 40 / 100),
                  "": (3, 1, 6, 1 / 6, 0.0), "ZZ": (4, 1, 6, 1 / 6, 20 / 100)}
    cd = got[("CCC", "XX")]
    assert (cd.rank, cd.coupon_share, cd.fare_share) == (1, 1.0, None)


def test_agency_commission_rates_by_currency(spark):
    # Made-up coupons: two currencies for one agency, a missing commission and an agency without fares.
    rows = [("A1", "EUR", 100.0, 10.0), ("A1", "EUR", 300.0, None), ("A1", "USD", 50.0, 5.0),
            (" A1", "EUR ", 0.0, 0.0), ("A2", "EUR", None, 3.0)]
    details = spark.createDataFrame(rows, "AGENCY_CODE_NUMBER string, CURRENCY_TYPE string, FARE_AMOUNT double, "
                                          "COMMISSION_AMOUNT double")
    got = {(r.agency, r.currency): (r.coupons, r.commissioned_coupons, float(r.fare_total),
                                    float(r.commission_total), r.commission_rate)
           for r in S.agency_commission_rates(details).collect()}
    assert got == {("A1", "EUR"): (3, 1, 400.0, 10.0, 10 / 400), ("A1", "USD"): (1, 1, 50.0, 5.0, 0.1),
                   ("A2", "EUR"): (1, 1, 0.0, 3.0, None)}
