"""Reports over the landing zone, read from ``landing_files`` and ``landing_lines`` tables.

Each function takes a session and the folder that holds the input tables and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import fields as R
from tarmac.operators import landing as L
from tarmac.operators import quality as Q
from tarmac.operators import fare_model as FM
from tarmac.operators import graphs as GR
from tarmac.operators import revisions as RV
from tarmac.operators import sales as S
from tarmac.operators.layouts import DETAIL, TRAILER
from tarmac.operators.ranking import global_rank
from tarmac.plans import curated as C
from tarmac.sources import tables as T

#: Run id and creation time used by the metadata report unless the caller gives others.
DEFAULT_LOAD_ID = "run-0001"
DEFAULT_CREATED = datetime(2026, 4, 1, 0, 0, 0, tzinfo=timezone.utc)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.delivery_lines(T.landing_lines(spark, tables_dir), T.landing_files(spark, tables_dir))


def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.deliveries(T.landing_files(spark, tables_dir))


def details(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    """Decoded detail records of all deliveries, with source and line_number.

    With ``names``, only those fields are built. Catalyst would prune the others anyway, but
    building 81 field expressions costs the driver about a second per query.
    """
    layout = DETAIL.select(list(names)) if names else DETAIL
    return L.detail_records(_lines(spark, tables_dir), layout)


VALIDATING = "TICKETING_CARRIER_VALIDATING_SUPP_CODE"
ROUTE = ("ORIGIN_AIRPORT_CITY_CODE", "DESTINATION_AIRPORT_CITY_CODE")


def headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict-integer header fields of every delivery with a header."""
    return L.header_ints(_lines(spark, tables_dir))


# --- discovery and raw line views ---------------------------------------------------------

def list_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _deliveries(spark, tables_dir).select("source", "delivery", "bytes")


def delivery_first_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.first_lines(_lines(spark, tables_dir))


def detail_line_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.detail_lines(_lines(spark, tables_dir)).select("source", "line_number", "value")


def trailer_line_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.trailer_lines(_lines(spark, tables_dir)).select("source", "line_number", "value")


# --- decoded tables -----------------------------------------------------------------------

def header_records(spark: SparkSession, tables_dir: str, load_id: str | None = None) -> DataFrame:
    load_id = load_id or L.new_load_id()
    h = L.header_records(_lines(spark, tables_dir))
    return L.with_guid(h, load_id).drop("source")


def trailer_records(spark: SparkSession, tables_dir: str, load_id: str | None = None) -> DataFrame:
    load_id = load_id or L.new_load_id()
    t = L.trailer_records(_lines(spark, tables_dir))
    return L.with_guid(t, load_id).select("GUID", *TRAILER.column_names)


def header_strict_ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headers(spark, tables_dir)


def _detail_fields(spark: SparkSession, tables_dir: str, names: list[str]) -> DataFrame:
    return L.detail_records(_lines(spark, tables_dir), DETAIL.select(names))


def detail_padded_ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _detail_fields(spark, tables_dir, ["445_MONTH", "COUPON_NUMBER", "SEATS_IN_FIRST_CLASS",
                                              "SEATS_IN_BUSINESS_CLASS", "SEATS_IN_ECONOMY_CLASS",
                                              "COUNTER", "SOURCE_CODE"]).select(
        "source", "line_number", "445_MONTH", "COUPON_NUMBER", "SEATS_IN_FIRST_CLASS",
        "SEATS_IN_BUSINESS_CLASS", "SEATS_IN_ECONOMY_CLASS", "COUNTER", "SOURCE_CODE")


AMOUNT_FIELDS = ["FARE_AMOUNT", "NET_FARE_AMOUNT", "TICKET_DOCUMENT_AMOUNT", "COMMISSION_AMOUNT",
                 "SUPPLEMENTARY_AMOUNT", "TAX_AMOUNT", "ORIGINAL_CURRENCY_FARE_AMOUNT",
                 "EXCHANGE_RATE_APPLIED", "TOTAL_BASE_FARE_AMOUNT", "GLOBAL_INDUSTRY_AVERAGE_FARE"]
DATE_FIELDS = ["PROCESSING_PERIOD_ENDING_DATE", "DATE_OF_ISSUE", "FLIGHT_DATE", "FLIGHT_ARRIVAL_DATE",
               "DATE_OF_EXCHANGE_RATE_APPLICATION"]


def detail_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _detail_fields(spark, tables_dir, AMOUNT_FIELDS).select("source", "line_number", *AMOUNT_FIELDS)


def detail_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _detail_fields(spark, tables_dir, DATE_FIELDS).select("source", "line_number", *DATE_FIELDS)


def detail_clock_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["FLIGHT_DEPARTURE_TIME", "DEPARTURE_AM_PM", "FLIGHT_ARRIVAL_TIME", "ARRIVAL_AM_PM"]
    return _detail_fields(spark, tables_dir, cols).select("source", "line_number", *cols)


def detail_flight_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["FLIGHT_NUMBER", "OPERATING_CARRIER_FLIGHT_NUMBER"]
    return _detail_fields(spark, tables_dir, cols).select("source", "line_number", *cols)


def booking_reference_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["PNR_REFERENCE", "AIRLINE_SYSTEM_DATA"]
    return _detail_fields(spark, tables_dir, cols).select("source", "line_number", *cols)


# --- lineage --------------------------------------------------------------------------------

def delivery_guid(spark: SparkSession, tables_dir: str, load_id: str | None = None) -> DataFrame:
    load_id = load_id or L.new_load_id()
    return _deliveries(spark, tables_dir).select("source", L.guid(load_id, "source").alias("GUID"))


def load_metadata(spark: SparkSession, tables_dir: str, load_id: str = DEFAULT_LOAD_ID,
                  created: datetime = DEFAULT_CREATED, **attributes) -> DataFrame:
    return L.file_metadata(_deliveries(spark, tables_dir), load_id, created, **attributes)


# --- structure and quality --------------------------------------------------------------------

def delivery_fare_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = L.detail_records(_lines(spark, tables_dir), DETAIL.select(["FARE_AMOUNT"]))
    return S.delivery_fare_totals(d, _deliveries(spark, tables_dir))


def trailer_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.trailer_count_reconciliation(_lines(spark, tables_dir))


def delivery_line_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.line_kind_counts(_lines(spark, tables_dir), _deliveries(spark, tables_dir))


def short_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.quarantined_lines(_lines(spark, tables_dir))


def dropped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.dropped_lines(_lines(spark, tables_dir))


def duplicate_detail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_detail_lines(_lines(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.redelivered_files(_lines(spark, tables_dir))


def delivery_completeness_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received, late and missing deliveries per reporting system and week."""
    return Q.completeness_by_system(headers(spark, tables_dir), _deliveries(spark, tables_dir))


def latest_revision_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_revision_per_period(headers(spark, tables_dir))


def delivery_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = headers(spark, tables_dir)
    files = _deliveries(spark, tables_dir).select("source", "modified_at")
    micros_per_day = 86_400_000_000
    lag = (F.unix_micros("modified_at") - F.unix_date("period_end") * F.lit(micros_per_day)) / F.lit(3.6e9)
    return (h.join(files, "source")
            .select("source", "reporting_system", "revision", L.int_as_date("period_end").alias("period_end"),
                    "modified_at")
            .withColumn("lag_hours", lag.cast("double")))


# --- load history -----------------------------------------------------------------------------

def load_audit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit = T.load_audit(spark, tables_dir)
    present = T.landing_files(spark, tables_dir).select(F.col("path").alias("SOURCE")).distinct().withColumn(
        "present", F.lit(True))
    per = audit.groupBy("SOURCE").agg(
        F.count(F.lit(1)).alias("loads"), F.countDistinct("TRANS_ID").alias("runs"),
        F.min("DATE_CREATED").alias("first_loaded"), F.max("DATE_CREATED").alias("last_loaded"))
    return per.join(present, "SOURCE", "left").select(
        "SOURCE", "loads", "runs", "first_loaded", "last_loaded", F.coalesce("present", F.lit(False)).alias("present"))


def unloaded_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    loaded = T.load_audit(spark, tables_dir).select(F.col("SOURCE").alias("source"))
    pending = _deliveries(spark, tables_dir).join(loaded, "source", "left_anti").select("source", "bytes", "modified_at")
    return global_rank(pending, [F.col("modified_at").asc(), F.col("source").asc()], "position").select(
        "source", "bytes", "modified_at", "position")


# --- sales and tickets ------------------------------------------------------------------------

def late_reported_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = L.detail_records(_lines(spark, tables_dir), DETAIL.select(["TICKET_ID", "DATE_OF_ISSUE"]))
    return S.late_reported_sales(d, headers(spark, tables_dir))


def revision_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries of each reporting period in revision order with detail and fare changes."""
    d = L.detail_records(_lines(spark, tables_dir), DETAIL.select(["FARE_AMOUNT"]))
    return S.revision_restatements(d, headers(spark, tables_dir))


def revision_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RV.field_changes(details(spark, tables_dir), _deliveries(spark, tables_dir))


def agency_refund_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agencies whose monthly refund share stands out from the other agencies of that month."""
    d = L.detail_records(_lines(spark, tables_dir),
                         DETAIL.select(["AGENCY_CODE_NUMBER", "445_MONTH", "SIGN_OF_THE_VALUE_AMOUNTS",
                                        "ORIGINAL_TICKET_ID"]))
    return S.agency_refund_outliers(d)


def agency_commission_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commission against fares per selling agency and currency, with the effective rate."""
    return S.agency_commission_rates(details(spark, tables_dir, "AGENCY_CODE_NUMBER", "CURRENCY_TYPE",
                                             "FARE_AMOUNT", "COMMISSION_AMOUNT"))


def header_detail_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = L.detail_records(_lines(spark, tables_dir), DETAIL.select(["TICKET_ID"]))
    return S.header_detail_join(d, headers(spark, tables_dir))


def carrier_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.carrier_month_sales(details(spark, tables_dir, VALIDATING, "445_MONTH", "TICKET_ID", "FARE_AMOUNT",
                                                   "SIGN_OF_THE_VALUE_AMOUNTS"))


def route_coupon_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.route_coupon_counts(details(spark, tables_dir, *ROUTE, "TICKET_ID", "FARE_AMOUNT"))


def route_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupons, tickets, fare and codeshare coupons per route and flight month, for network planning."""
    return S.route_month_revenue(details(spark, tables_dir, *ROUTE, "FLIGHT_DATE", "TICKET_ID", "FARE_AMOUNT",
                                         "CARRIER_CODE", "OPERATING_CARRIER"))


def route_carrier_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing carriers' coupon and fare shares on each directed route, ranked."""
    return S.route_carrier_share(details(spark, tables_dir, *ROUTE, "CARRIER_CODE", "FARE_AMOUNT"))


def top_routes_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.top_routes_per_carrier(details(spark, tables_dir, *ROUTE, "CARRIER_CODE"))


def agency_sales_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.agency_sales_ranking(details(spark, tables_dir, "AGENCY_CODE_NUMBER", "TICKET_ID",
                                                    "TICKET_DOCUMENT_AMOUNT"))


def ticket_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.ticket_itineraries(details(spark, tables_dir, *ROUTE, "TICKET_ID", "COUPON_NUMBER"))


def latest_coupons(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """One row per ticket and coupon with the given fields of its latest detail."""
    return C.latest_details(details(spark, tables_dir, "TICKET_ID", "COUPON_NUMBER", *fields), headers(spark, tables_dir), *fields)


def ticket_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.ticket_connections(latest_coupons(spark, tables_dir, *S.CONNECTION_FIELDS))


def unflown_ticket_liability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money taken for coupons not yet flown, rolled forward by month."""
    return S.unflown_liability(latest_coupons(spark, tables_dir, *S.LIABILITY_FIELDS))


def delivery_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled, unreadable and different values of every detail field in every delivery."""
    return Q.field_profile(_lines(spark, tables_dir))


def incomplete_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.incomplete_tickets(details(spark, tables_dir, "TICKET_ID", "TRANSACTION_COUPON_TOTAL", "COUPON_NUMBER"))


def exchange_refund_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.exchange_refund_links(details(spark, tables_dir, "TICKET_ID", "ORIGINAL_TICKET_ID", "TRANSACTION_CODE",
                                                     "DATE_OF_ISSUE"))


def exchange_value_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchanged tickets whose value differs from the ticket they replace, with the change."""
    d = details(spark, tables_dir, "TICKET_ID", "COUPON_NUMBER", "TICKET_DOCUMENT_AMOUNT", "TRANSACTION_CODE",
                "ORIGINAL_TICKET_ID")
    return S.exchange_value_reconciliation(d, _deliveries(spark, tables_dir))


def currency_conversion_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.currency_conversion_check(details(spark, tables_dir, "FARE_AMOUNT", "ORIGINAL_CURRENCY_FARE_AMOUNT",
                                                         "EXCHANGE_RATE_APPLIED"))


def signed_daily_net_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.signed_daily_net_sales(details(spark, tables_dir, "DATE_OF_ISSUE", "CURRENCY_TYPE",
                                                      "SIGN_OF_THE_VALUE_AMOUNTS", "TICKET_DOCUMENT_AMOUNT"))


def rolling_weekly_carrier_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.rolling_weekly_carrier_fares(details(spark, tables_dir, VALIDATING, "DATE_OF_ISSUE", "FARE_AMOUNT"))


def booking_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far ahead of the flight coupons are issued, per validating carrier and issue month."""
    return S.booking_lead_time(details(spark, tables_dir, VALIDATING, "DATE_OF_ISSUE", "FLIGHT_DATE"))


def cabin_mix_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.cabin_mix_by_carrier(details(spark, tables_dir, "CARRIER_CODE", "DOMINANT_CABIN_CLASS"))


def fare_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.fare_outliers(details(spark, tables_dir, *ROUTE, "FARE_AMOUNT"))


def approx_route_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_route_fare_quantiles(details(spark, tables_dir, *ROUTE, "FARE_AMOUNT"))


def approx_distinct_tickets_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_distinct_tickets_per_carrier(details(spark, tables_dir, VALIDATING, "445_MONTH", "TICKET_ID"))


def stratified_detail_sample(spark: SparkSession, tables_dir: str, k: int = 50, seed: int = 17) -> DataFrame:
    return S.stratified_sample(details(spark, tables_dir, VALIDATING), k=k, seed=seed)


# --- ticket and route graphs -------------------------------------------------------------------

def _ticket_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = L.detail_records(_lines(spark, tables_dir), DETAIL.select(["TICKET_ID", "ORIGINAL_TICKET_ID"]))
    return (d.select(R.trimmed_code("TICKET_ID").alias("ticket"), R.trimmed_code("ORIGINAL_TICKET_ID").alias("original"))
            .where(F.length("original") > 0))


def exchange_chain_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = _ticket_links(spark, tables_dir).groupBy("ticket").agg(F.min("original").alias("next"))
    return GR.chain_roots(links, "ticket", "next").withColumnRenamed("ticket", "TICKET_ID")


def ticket_exchange_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = _ticket_links(spark, tables_dir).distinct()
    return GR.connected_components(edges, "ticket", "original").withColumnRenamed("node", "ticket")


def route_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = L.detail_records(_lines(spark, tables_dir),
                         DETAIL.select(["ORIGIN_AIRPORT_CITY_CODE", "DESTINATION_AIRPORT_CITY_CODE"]))
    edges = (d.select(R.trimmed_code("ORIGIN_AIRPORT_CITY_CODE").alias("origin"),
                      R.trimmed_code("DESTINATION_AIRPORT_CITY_CODE").alias("destination"))
             .where((F.length("origin") > 0) & (F.length("destination") > 0)).distinct())
    return GR.reachability(edges)


def fare_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FM.fare_estimate(details(spark, tables_dir, *FM.INPUT_FIELDS))
