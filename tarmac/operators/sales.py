"""Reports over decoded detail records: sales, routes, agencies, tickets and quality checks.

Inputs are detail records as produced by ``landing.detail_records`` (source, line_number
and the detail columns). Code fields are compared trimmed of spaces and U+00A0, with
case kept. Amounts are cast to ``decimal(20,4)`` before summing, so totals are exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import fields as R
from tarmac.operators.landing import int_as_date
from tarmac.operators.ranking import global_rank, top_k
from tarmac.session import checkpoint_root, stored

MONEY = "decimal(20,4)"


def money(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact four-place sum of an amount; NULL when no amount is present."""
    return F.sum(money(c)).cast(MONEY)


def code(name: str) -> Column:
    return R.trimmed_code(name)


def delivery_fare_totals(details: DataFrame, delivery_list: DataFrame) -> DataFrame:
    """Detail records and fare total per delivery, empty deliveries included."""
    per = details.groupBy("source").agg(F.count(F.lit(1)).alias("records"),
                                        money_sum("FARE_AMOUNT").alias("fare_total"))
    return (delivery_list.select("source").join(per, "source", "left")
            .select("source", F.coalesce("records", F.lit(0)).cast("long").alias("records"), "fare_total"))


def carrier_month_sales(details: DataFrame) -> DataFrame:
    """Coupons, distinct tickets, fare total and refund coupons per validating carrier and month."""
    return (details.select(code("TICKETING_CARRIER_VALIDATING_SUPP_CODE").alias("carrier"),
                           F.col("445_MONTH").alias("month"), code("TICKET_ID").alias("ticket"),
                           "FARE_AMOUNT", code("SIGN_OF_THE_VALUE_AMOUNTS").alias("sign"))
            .groupBy("carrier", "month")
            .agg(F.count(F.lit(1)).alias("coupons"), F.countDistinct("ticket").alias("tickets"),
                 money_sum("FARE_AMOUNT").alias("fare_total"),
                 F.count_if(F.col("sign") == "-").alias("refund_coupons")))


def _routes(details: DataFrame, *extra: Column | str) -> DataFrame:
    return details.select(code("ORIGIN_AIRPORT_CITY_CODE").alias("origin"),
                          code("DESTINATION_AIRPORT_CITY_CODE").alias("destination"), *extra)


def route_month_revenue(details: DataFrame) -> DataFrame:
    """Coupons, distinct tickets, fare and codeshare coupons per directed route and flight month.

    ``month`` is the first day of the FLIGHT_DATE month (NULL dates form their own group). A
    codeshare coupon has a non-blank operating carrier that differs from the marketing carrier.
    """
    marketing, operating = code("CARRIER_CODE"), code("OPERATING_CARRIER")
    codeshare = (F.length(operating) > 0) & (operating != marketing)
    return (_routes(details, F.trunc("FLIGHT_DATE", "month").alias("month"), code("TICKET_ID").alias("ticket"),
                    "FARE_AMOUNT", codeshare.alias("_codeshare"))
            .groupBy("origin", "destination", "month")
            .agg(F.count(F.lit(1)).alias("coupons"), F.countDistinct("ticket").alias("tickets"),
                 F.coalesce(money_sum("FARE_AMOUNT"), F.lit(0).cast(MONEY)).alias("fare_total"),
                 F.count_if("_codeshare").alias("codeshare_coupons")))


def route_coupon_counts(details: DataFrame) -> DataFrame:
    """Coupons, distinct tickets and mean fare per directed airport pair."""
    return (_routes(details, code("TICKET_ID").alias("ticket"), "FARE_AMOUNT")
            .groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("coupons"), F.countDistinct("ticket").alias("tickets"),
                 F.avg("FARE_AMOUNT").alias("avg_fare")))


def top_routes_per_carrier(details: DataFrame, k: int = 5) -> DataFrame:
    """Each marketing carrier's ``k`` busiest routes by coupons; ties to smaller origin, destination."""
    counts = (_routes(details, code("CARRIER_CODE").alias("carrier"))
              .groupBy("carrier", "origin", "destination").agg(F.count(F.lit(1)).alias("coupons")))
    order = [F.col("coupons").desc(), F.col("origin").asc_nulls_first(), F.col("destination").asc_nulls_first()]
    ranked = top_k(counts, ["carrier"], order, k, salt_cols=["origin", "destination"])
    return ranked.select("carrier", F.col("rank").cast("int").alias("rank"), "origin", "destination", "coupons")


def route_carrier_share(details: DataFrame) -> DataFrame:
    """Each marketing carrier's share of the coupons and fares on every directed route.

    ``rank`` orders a route's carriers by coupons, ties to the smaller carrier code. Coupons
    are counted per (route, carrier) first, combined map-side; the route totals and ranks
    then run over those counts, whose rows per route are bounded by the number of carriers.
    """
    per = (_routes(details, code("CARRIER_CODE").alias("carrier"), "FARE_AMOUNT")
           .groupBy("origin", "destination", "carrier")
           .agg(F.count(F.lit(1)).alias("coupons"),
                F.coalesce(money_sum("FARE_AMOUNT"), F.lit(0).cast(MONEY)).alias("fare_total")))
    route = Window.partitionBy("origin", "destination")
    ranked = route.orderBy(F.col("coupons").desc(), F.col("carrier").asc_nulls_first())
    route_coupons = F.sum("coupons").over(route)
    route_fare = F.sum("fare_total").over(route)
    return per.select(
        "origin", "destination", "carrier", "coupons", route_coupons.alias("route_coupons"),
        (F.col("coupons") / route_coupons).alias("coupon_share"), "fare_total",
        F.when(route_fare != 0, F.col("fare_total").cast("double") / route_fare.cast("double")).alias("fare_share"),
        F.row_number().over(ranked).cast("int").alias("rank"))


def late_reported_sales(details: DataFrame, headers: DataFrame) -> DataFrame:
    """Coupons issued before the start of the reporting period of the delivery that reports them."""
    periods = stored(headers.select("source", int_as_date("period_start").alias("period_start")), "periods")
    joined = details.select("source", "line_number", "TICKET_ID", "DATE_OF_ISSUE").join(periods, "source")
    return (joined.where(F.col("DATE_OF_ISSUE") < F.col("period_start"))
            .select("source", "line_number", "TICKET_ID", "DATE_OF_ISSUE", "period_start",
                    F.datediff("period_start", "DATE_OF_ISSUE").alias("days_late")))


def latest_revision_per_period(headers: DataFrame) -> DataFrame:
    """Per reporting system and period, the delivery with the latest revision and processing stamp."""
    key = ["reporting_system", "period_start", "period_end"]
    w = Window.partitionBy(*key)
    order = [F.col("revision").desc(), F.col("processing_date").desc(), F.col("processing_time").desc(),
             F.col("source").asc()]
    return (headers.withColumn("deliveries", F.count(F.lit(1)).over(w))
            .withColumn("_r", F.row_number().over(w.orderBy(*order)))
            .where(F.col("_r") == 1)
            .select(*key, "source", "revision", "deliveries"))


def revision_restatements(details: DataFrame, headers: DataFrame) -> DataFrame:
    """Each delivery of a reporting period in revision order, with its volume change against the one before.

    Details are counted and their fares summed per delivery first (combined map-side); the
    window then runs over headers only, one row per delivery, grouped by period.
    """
    per = details.groupBy("source").agg(F.count(F.lit(1)).alias("_details"),
                                        money_sum("FARE_AMOUNT").alias("_fare"))
    key = ["reporting_system", "period_start", "period_end"]
    w = Window.partitionBy(*key).orderBy("revision", "processing_date", "processing_time", "source")
    d = (headers.join(per, "source", "left")
         .select(*key, "source", "revision", "processing_date", "processing_time",
                 F.coalesce("_details", F.lit(0)).cast("long").alias("details"),
                 F.coalesce("_fare", F.lit(0).cast(MONEY)).cast(MONEY).alias("fare_total")))
    return d.select(
        *key, F.row_number().over(w).cast("int").alias("sequence"), "source", "revision", "details", "fare_total",
        F.lag("source").over(w).alias("previous_source"),
        (F.col("details") - F.lag("details").over(w)).alias("detail_change"),
        (F.col("fare_total") - F.lag("fare_total").over(w)).cast("decimal(21,4)").alias("fare_change"))


def agency_refund_outliers(details: DataFrame, min_coupons: int = 20, z_limit: float = 3.0) -> DataFrame:
    """Refund and exchange shares per selling agency and month, scored against the month's peers.

    Peers are the agencies with at least ``min_coupons`` coupons in the same month (NULL is
    its own month). ``z`` is the agency's refund share in peer standard deviations from the
    peer mean; it is NULL for agencies below ``min_coupons`` or when peers do not vary.
    ``flagged`` marks z above ``z_limit``. Every aggregation combines map-side, and the
    peer statistics are one row per month.
    """
    d = details.select(code("AGENCY_CODE_NUMBER").alias("agency"), F.col("445_MONTH").alias("month"),
                       (code("SIGN_OF_THE_VALUE_AMOUNTS") == "-").alias("_refund"),
                       (F.length(code("ORIGINAL_TICKET_ID")) > 0).alias("_exchange"))
    per = (d.groupBy("agency", "month")
           .agg(F.count(F.lit(1)).alias("coupons"), F.count_if("_refund").alias("refund_coupons"),
                F.count_if("_exchange").alias("exchange_coupons"))
           .withColumn("refund_share", F.col("refund_coupons") / F.col("coupons")))
    peers = (per.where(F.col("coupons") >= min_coupons)
             .groupBy(F.col("month").alias("_month"))
             .agg(F.count(F.lit(1)).alias("peer_agencies"), F.avg("refund_share").alias("peer_mean_share"),
                  F.stddev_pop("refund_share").alias("_std")))
    joined = per.join(peers, F.col("month").eqNullSafe(F.col("_month")), "left")
    z = F.when((F.col("coupons") >= min_coupons) & (F.col("_std") > 0),
               (F.col("refund_share") - F.col("peer_mean_share")) / F.col("_std"))
    return joined.select(
        "agency", "month", "coupons", "refund_coupons", "exchange_coupons", "refund_share",
        F.coalesce("peer_agencies", F.lit(0)).cast("long").alias("peer_agencies"), "peer_mean_share",
        z.alias("z"), F.coalesce(z > z_limit, F.lit(False)).alias("flagged"))


def agency_commission_rates(details: DataFrame) -> DataFrame:
    """Commission paid against fares per selling agency and currency.

    Totals are exact four-place sums; ``commission_rate`` is commission over fare and NULL
    when the agency sold no fare in that currency. Grouping by currency keeps amounts of
    different currencies apart. One aggregation, combined map-side.
    """
    d = details.select(code("AGENCY_CODE_NUMBER").alias("agency"), code("CURRENCY_TYPE").alias("currency"),
                       "FARE_AMOUNT", "COMMISSION_AMOUNT")
    per = (d.groupBy("agency", "currency")
           .agg(F.count(F.lit(1)).alias("coupons"),
                F.count_if(F.col("COMMISSION_AMOUNT") > 0).alias("commissioned_coupons"),
                F.coalesce(money_sum("FARE_AMOUNT"), F.lit(0).cast(MONEY)).alias("fare_total"),
                F.coalesce(money_sum("COMMISSION_AMOUNT"), F.lit(0).cast(MONEY)).alias("commission_total")))
    rate = F.when(F.col("fare_total") != 0,
                  F.col("commission_total").cast("double") / F.col("fare_total").cast("double"))
    return per.withColumn("commission_rate", rate)


def header_detail_join(details: DataFrame, headers: DataFrame) -> DataFrame:
    """Each detail with its delivery's header fields (NULL without a header); never drops or repeats details."""
    h = stored(headers.select("source", "reporting_system", "period_start", "period_end", "revision"), "headers")
    return details.select("source", "line_number", "TICKET_ID").join(h, "source", "left")


def agency_sales_ranking(details: DataFrame) -> DataFrame:
    """Distinct tickets, document amount and dense rank by amount per selling agency."""
    per = (details.select(code("AGENCY_CODE_NUMBER").alias("agency"), code("TICKET_ID").alias("ticket"),
                          "TICKET_DOCUMENT_AMOUNT")
           .groupBy("agency")
           .agg(F.countDistinct("ticket").alias("tickets"),
                F.coalesce(money_sum("TICKET_DOCUMENT_AMOUNT"), F.lit(0).cast(MONEY)).alias("amount")))
    return global_rank(per, [F.col("amount").desc()], "rank", dense_on=["amount"]).select(
        "agency", "tickets", "amount", "rank")


def ticket_itineraries(details: DataFrame) -> DataFrame:
    """Each ticket's coupons as an ordered list of ``ORIGIN-DESTINATION`` legs."""
    legs = (details.where(F.col("COUPON_NUMBER").isNotNull())
            .select(code("TICKET_ID").alias("TICKET_ID"), "COUPON_NUMBER",
                    code("ORIGIN_AIRPORT_CITY_CODE").alias("origin"), code("DESTINATION_AIRPORT_CITY_CODE").alias("destination"))
            .distinct().withColumn("leg", F.concat_ws("-", "origin", "destination")))
    return (legs.groupBy("TICKET_ID")
            .agg(F.countDistinct("COUPON_NUMBER").alias("coupons"),
                 F.sort_array(F.collect_list(F.struct("COUPON_NUMBER", "leg"))).alias("_legs"))
            .select("TICKET_ID", "coupons", F.col("_legs.leg").alias("itinerary")))


#: Detail fields that ``ticket_connections`` reads.
CONNECTION_FIELDS = ("ORIGIN_AIRPORT_CITY_CODE", "DESTINATION_AIRPORT_CITY_CODE", "FLIGHT_DATE", "FLIGHT_DEPARTURE_TIME",
                     "DEPARTURE_AM_PM", "FLIGHT_ARRIVAL_DATE", "FLIGHT_ARRIVAL_TIME", "ARRIVAL_AM_PM")


def ticket_connections(coupons: DataFrame) -> DataFrame:
    """Minutes on the ground between a ticket's coupons n and n + 1 where the second starts at the first's end.

    ``coupons`` has one row per ticket and coupon. Both times are local to the shared airport. Negative
    minutes mean a connection that can't be made, NULL that a date or time is missing. A ticket has at most
    ten coupons, as their number is one digit, so its window is small even for a blank ticket id.
    """
    def moment(day: str, time: str, marker: str) -> Column:
        return F.unix_date(day).cast("long") * 1440 + R.clock_minutes(time, marker)

    legs = coupons.select(
        "TICKET_ID", "COUPON_NUMBER", code("ORIGIN_AIRPORT_CITY_CODE").alias("origin"),
        code("DESTINATION_AIRPORT_CITY_CODE").alias("airport"),
        moment("FLIGHT_DATE", "FLIGHT_DEPARTURE_TIME", "DEPARTURE_AM_PM").alias("leaves"),
        moment("FLIGHT_ARRIVAL_DATE", "FLIGHT_ARRIVAL_TIME", "ARRIVAL_AM_PM").alias("lands"))
    following = F.lead(F.struct("COUPON_NUMBER", "origin", "leaves")).over(
        Window.partitionBy("TICKET_ID").orderBy("COUPON_NUMBER"))
    return (legs.withColumn("next", following)
            .where((F.col("next.COUPON_NUMBER") == F.col("COUPON_NUMBER") + 1) & (F.col("airport") != "")
                   & (F.col("next.origin") == F.col("airport")))
            .select("TICKET_ID", "COUPON_NUMBER", "airport", (F.col("next.leaves") - F.col("lands")).alias("ground_minutes")))


#: Detail fields that ``unflown_liability`` reads.
LIABILITY_FIELDS = ("TICKETING_CARRIER_VALIDATING_SUPP_CODE", "CURRENCY_TYPE", "TRANSACTION_CODE", "FARE_AMOUNT", "DATE_OF_ISSUE",
                    "FLIGHT_DATE", "ORIGINAL_TICKET_ID")


def unflown_liability(coupons: DataFrame) -> DataFrame:
    """Fares sold but not yet flown or returned, by validating carrier, currency and month.

    ``coupons`` has one row per ticket and coupon. A coupon is sold (code I or E) in the month of issue. It is
    returned when another ticket refunds or exchanges its ticket before the flight, and otherwise flown on the
    day of the flight; neither comes before the sale. Months without a change have no row.
    """
    c = coupons.select("TICKET_ID", *[code(name).alias(name) for name in ("TRANSACTION_CODE", "ORIGINAL_TICKET_ID")],
                       code("TICKETING_CARRIER_VALIDATING_SUPP_CODE").alias("carrier"), code("CURRENCY_TYPE").alias("currency"),
                       money("FARE_AMOUNT").alias("fare"), F.col("DATE_OF_ISSUE").alias("issued"),
                       F.col("FLIGHT_DATE").alias("flight"))
    back = (c.where(F.col("TRANSACTION_CODE").isin("R", "E") & (F.col("ORIGINAL_TICKET_ID") != "")
                    & (F.col("ORIGINAL_TICKET_ID") != F.col("TICKET_ID")))
            .groupBy(F.col("ORIGINAL_TICKET_ID").alias("TICKET_ID")).agg(F.min("issued").alias("given_back")))
    sold = (c.where(F.col("TRANSACTION_CODE").isin("I", "E")).dropna(subset=["fare", "issued", "flight"])
            .join(back, "TICKET_ID", "left").withColumn("returned", F.coalesce(F.col("given_back") < F.col("flight"), F.lit(False))))
    end = F.greatest("issued", F.when(F.col("returned"), F.col("given_back")).otherwise(F.col("flight")))

    def change(day: Column, kind: Column) -> Column:
        return F.struct(F.trunc(day, "month").alias("month"), kind.alias("kind"))

    changes = F.array(change(F.col("issued"), F.lit("sold")),
                      change(end, F.when(F.col("returned"), "returned").otherwise("flown")))
    months = (sold.select("carrier", "currency", "fare", F.explode(changes).alias("change"))
              .groupBy("carrier", "currency", "change.month")
              .agg(*[F.sum(F.when(F.col("change.kind") == kind, F.col("fare")).otherwise(0)).cast(MONEY).alias(kind)
                     for kind in ("sold", "flown", "returned")]))
    change_of_month = F.col("sold") - F.col("flown") - F.col("returned")
    sofar = F.sum(change_of_month).over(Window.partitionBy("carrier", "currency").orderBy("month"))
    return months.select("carrier", "currency", "month", (sofar - change_of_month).cast(MONEY).alias("opening"), "sold", "flown",
                         "returned", sofar.cast(MONEY).alias("closing"))


def incomplete_tickets(details: DataFrame) -> DataFrame:
    """Tickets whose distinct coupon numbers differ from 1..declared coupon total."""
    per = (details.select(code("TICKET_ID").alias("TICKET_ID"),
                          R.padded_int("TRANSACTION_COUPON_TOTAL").alias("total"), "COUPON_NUMBER")
           .groupBy("TICKET_ID")
           .agg(F.max("total").alias("expected"),
                F.sort_array(F.collect_set("COUPON_NUMBER")).alias("present")))
    full = F.when(F.col("expected") >= 1, F.sequence(F.lit(1), F.col("expected"))).otherwise(
        F.array().cast("array<int>"))
    return (per.where(F.col("expected").isNull() | (F.col("present") != full))
            .select("TICKET_ID", F.col("expected").cast("int").alias("expected"),
                    F.col("present").cast("array<int>").alias("present")))


def exchange_refund_links(details: DataFrame) -> DataFrame:
    """Exchanged or refunded tickets linked to the originals they reference."""
    d = details.select(code("TICKET_ID").alias("TICKET_ID"), code("ORIGINAL_TICKET_ID").alias("ORIGINAL_TICKET_ID"),
                       code("TRANSACTION_CODE").alias("code"), "DATE_OF_ISSUE")
    links = (d.where(F.length("ORIGINAL_TICKET_ID") > 0)
             .groupBy("TICKET_ID", "ORIGINAL_TICKET_ID")
             .agg(F.sort_array(F.collect_set("code")).alias("codes")))
    originals = (d.groupBy(F.col("TICKET_ID").alias("ORIGINAL_TICKET_ID"))
                 .agg(F.min("DATE_OF_ISSUE").alias("original_issue"))
                 .withColumn("original_found", F.lit(True)))
    return (links.join(originals, "ORIGINAL_TICKET_ID", "left")
            .select("TICKET_ID", "ORIGINAL_TICKET_ID", "codes",
                    F.coalesce("original_found", F.lit(False)).alias("original_found"), "original_issue"))


def exchange_value_reconciliation(details: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Exchanged tickets with their document value against the value of the ticket they replace.

    A ticket's value is the sum of its coupons' document amounts. A coupon that appears in
    several deliveries (re-sent or restated) counts once, with the amount of the delivery that
    arrived last (``arrivals``: source, modified_at; source breaks ties, then the last line).
    Links are the distinct (ticket, original) pairs of exchange coupons (transaction code
    ``E``). ``outcome`` is ``lost``, ``created`` or ``even`` by the sign of the change, and NULL
    when the original is not among the details or either value is unknown.

    Deliveries are numbered by arrival first (one row per file), so "last seen" is a single
    number (arrival, then line number) and both aggregations stay hash-based and combine
    map-side. The per-ticket table is checkpointed (it is read twice, as exchange and as
    original) and joined with itself once, on the original ticket.
    """
    checkpoint_root(details.sparkSession)
    numbered = global_rank(arrivals.select("source", "modified_at"),
                           [F.col("modified_at").asc(), F.col("source").asc()], "_arrival")
    seen = F.col("_arrival").cast("decimal(10,0)") * F.lit(Decimal(2**63)) + F.col("line_number")
    d = details.join(numbered.select("source", "_arrival"), "source").select(
        code("TICKET_ID").alias("ticket"), F.col("COUPON_NUMBER").alias("coupon"),
        money("TICKET_DOCUMENT_AMOUNT").alias("amount"), seen.alias("_seen"),
        F.when((code("TRANSACTION_CODE") == "E") & (F.length(code("ORIGINAL_TICKET_ID")) > 0),
               code("ORIGINAL_TICKET_ID")).alias("_original"))
    per_coupon = (d.groupBy("ticket", "coupon")
                  .agg(F.max_by("amount", "_seen").alias("amount"),
                       F.collect_set("_original").alias("_originals")))
    per_ticket = (per_coupon.groupBy("ticket")
                  .agg(F.count(F.lit(1)).alias("coupons"), F.sum("amount").cast(MONEY).alias("document_total"),
                       F.array_distinct(F.flatten(F.collect_list("_originals"))).alias("_originals"))
                  .checkpoint())
    links = per_ticket.select(
        "ticket", "coupons", "document_total", F.explode("_originals").alias("original"))
    originals = per_ticket.select(F.col("ticket").alias("original"), F.col("coupons").alias("original_coupons"),
                                  F.col("document_total").alias("original_document_total"),
                                  F.lit(True).alias("original_found"))
    change = (F.col("document_total") - F.col("original_document_total")).cast("decimal(21,4)")
    return (links.join(originals, "original", "left")
            .select(F.col("ticket").alias("TICKET_ID"), F.col("original").alias("ORIGINAL_TICKET_ID"),
                    "coupons", "document_total",
                    F.coalesce("original_found", F.lit(False)).alias("original_found"),
                    "original_coupons", "original_document_total", change.alias("value_change"))
            .withColumn("outcome", F.when(F.col("value_change") < 0, "lost")
                        .when(F.col("value_change") > 0, "created")
                        .when(F.col("value_change") == 0, "even")))


def currency_conversion_check(details: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Coupons whose fare differs from original-currency fare times rate by more than ``tolerance``."""
    converted = F.col("ORIGINAL_CURRENCY_FARE_AMOUNT") * F.col("EXCHANGE_RATE_APPLIED")
    d = (details.where(F.col("FARE_AMOUNT").isNotNull() & F.col("ORIGINAL_CURRENCY_FARE_AMOUNT").isNotNull()
                       & F.col("EXCHANGE_RATE_APPLIED").isNotNull())
         .select("source", "line_number", "FARE_AMOUNT", converted.alias("converted")))
    rel = F.abs(F.col("converted") - F.col("FARE_AMOUNT")) / F.greatest(F.abs("FARE_AMOUNT"), F.lit(0.01))
    return d.withColumn("rel_diff", rel).where(F.col("rel_diff") > tolerance)


def signed_daily_net_sales(details: DataFrame) -> DataFrame:
    """Net document amount per issue date and currency, with the sign field applied."""
    sign = code("SIGN_OF_THE_VALUE_AMOUNTS")
    signed = F.when(sign == "-", -F.col("TICKET_DOCUMENT_AMOUNT")).otherwise(F.col("TICKET_DOCUMENT_AMOUNT"))
    return (details.where(F.col("DATE_OF_ISSUE").isNotNull())
            .select("DATE_OF_ISSUE", code("CURRENCY_TYPE").alias("currency"), signed.alias("signed"))
            .groupBy("DATE_OF_ISSUE", "currency")
            .agg(F.count(F.lit(1)).alias("coupons"),
                 F.coalesce(money_sum("signed"), F.lit(0).cast(MONEY)).alias("net")))


def rolling_weekly_carrier_fares(details: DataFrame, days: int = 7) -> DataFrame:
    """Each carrier's daily fare total and its trailing ``days``-day sum (missing days count 0)."""
    daily = (details.where(F.col("DATE_OF_ISSUE").isNotNull())
             .select(code("TICKETING_CARRIER_VALIDATING_SUPP_CODE").alias("carrier"),
                     F.col("DATE_OF_ISSUE").alias("day"), "FARE_AMOUNT")
             .groupBy("carrier", "day")
             .agg(F.coalesce(money_sum("FARE_AMOUNT"), F.lit(0).cast(MONEY)).alias("day_fare")))
    w = (Window.partitionBy("carrier").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("carrier", "day", "day_fare",
                        F.sum("day_fare").over(w).cast("decimal(22,4)").alias("week_fare"))


#: Booking windows of the lead-time report: column name and inclusive day range.
LEAD_WINDOWS = (("within_7_days", 0, 7), ("within_30_days", 8, 30), ("within_90_days", 31, 90))


def booking_lead_time(details: DataFrame) -> DataFrame:
    """Days from issue to flight per validating carrier and issue month, as booking windows.

    ``lead`` is FLIGHT_DATE minus DATE_OF_ISSUE in days; coupons missing either date count
    in ``coupons`` only. Negative leads (flown before issued) are counted apart as a data
    error and left out of the windows but kept in the minimum and mean. One aggregation,
    combined map-side, so a carrier holding much of the data costs one partial row per task.
    """
    d = details.select(code("TICKETING_CARRIER_VALIDATING_SUPP_CODE").alias("carrier"),
                       F.date_format("DATE_OF_ISSUE", "yyyy-MM").alias("issue_month"),
                       F.datediff("FLIGHT_DATE", "DATE_OF_ISSUE").alias("lead"))
    lead = F.col("lead")
    windows = [F.count_if(lead.between(lo, hi)).alias(name) for name, lo, hi in LEAD_WINDOWS]
    return (d.groupBy("carrier", "issue_month")
            .agg(F.count(F.lit(1)).alias("coupons"), F.count("lead").alias("dated_coupons"),
                 F.count_if(lead < 0).alias("flown_before_issue"), *windows,
                 F.count_if(lead > LEAD_WINDOWS[-1][2]).alias("beyond_90_days"),
                 F.min("lead").alias("min_lead_days"), F.max("lead").alias("max_lead_days"),
                 F.avg("lead").alias("mean_lead_days")))


#: Cabin classes with their own column in the cabin mix; anything else counts as other.
CABIN_CLASSES = ("Y", "C", "F", "W")


def cabin_mix_by_carrier(details: DataFrame) -> DataFrame:
    """Coupons per marketing carrier by dominant cabin class, as columns."""
    cabin = code("DOMINANT_CABIN_CLASS")
    d = details.select(code("CARRIER_CODE").alias("carrier"), cabin.alias("cabin"))
    known = F.col("cabin").isin(*CABIN_CLASSES)
    aggs = [F.count_if(F.col("cabin") == c).alias(c.lower()) for c in CABIN_CLASSES]
    aggs.append(F.count_if(~F.coalesce(known, F.lit(False))).alias("other"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return d.groupBy("carrier").agg(*aggs)


def fare_outliers(details: DataFrame, min_fares: int = 30, z_limit: float = 3.0) -> DataFrame:
    """Coupons whose fare lies more than ``z_limit`` standard deviations from their route's mean."""
    fares = _routes(details, "source", "line_number", "FARE_AMOUNT").where(F.col("FARE_AMOUNT").isNotNull())
    stats = (fares.groupBy(F.col("origin").alias("_o"), F.col("destination").alias("_d"))
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("FARE_AMOUNT").alias("_mean"),
                  F.stddev_pop("FARE_AMOUNT").alias("_std"))
             .where((F.col("_n") >= min_fares) & (F.col("_std") > 0)))
    stats = stored(stats, "routes")
    z = (F.col("FARE_AMOUNT") - F.col("_mean")) / F.col("_std")
    joined = fares.join(stats, F.col("origin").eqNullSafe(F.col("_o")) & F.col("destination").eqNullSafe(F.col("_d")))
    return (joined.select("source", "line_number", "origin", "destination", "FARE_AMOUNT", z.alias("z"))
            .where(F.abs("z") > z_limit))


def approx_route_fare_quantiles(details: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile fare per route from Spark's quantile sketch (rank error ~1/accuracy)."""
    q = F.percentile_approx("FARE_AMOUNT", [0.5, 0.9], accuracy)
    return (_routes(details, "FARE_AMOUNT").where(F.col("FARE_AMOUNT").isNotNull())
            .groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("fares"), q.alias("_q"))
            .select("origin", "destination", "fares", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_distinct_tickets_per_carrier(details: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact coupons and HyperLogLog++ estimate of distinct tickets per carrier and month."""
    return (details.select(code("TICKETING_CARRIER_VALIDATING_SUPP_CODE").alias("carrier"),
                           F.col("445_MONTH").alias("month"), code("TICKET_ID").alias("ticket"))
            .groupBy("carrier", "month")
            .agg(F.count(F.lit(1)).alias("coupons"),
                 F.approx_count_distinct("ticket", rsd).cast("double").alias("tickets")))


def stratified_sample(details: DataFrame, k: int = 50, seed: int = 0,
                      stratum: Column | None = None) -> DataFrame:
    """Exactly ``min(k, n)`` details per validating carrier, each subset equally likely for a seed.

    Every detail gets a pseudo-random key from a seeded hash of its identity; the sample
    is the ``k`` smallest keys per carrier, found with the salted two-stage top-k.
    """
    stratum = stratum if stratum is not None else code("TICKETING_CARRIER_VALIDATING_SUPP_CODE")
    keyed = details.select("source", "line_number", stratum.alias("carrier")).withColumn(
        "_key", F.xxhash64(F.lit(seed), "source", "line_number"))
    order = [F.col("_key"), F.col("source"), F.col("line_number")]
    return top_k(keyed, ["carrier"], order, k, salt_cols=["source", "line_number"]).select(
        "source", "line_number", "carrier")
