"""A sales mart: one fact row per coupon, and agency, carrier, route and issue date dimensions.

Each dimension has one row per distinct value among the coupons, a blank code or a missing date included,
with a whole number as its key. What describes an agency, its name and city, stands in its dimension alone,
as on its latest coupon. Codes and names are trimmed of spaces and U+00A0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.fields import trimmed_code
from tarmac.operators.ranking import global_rank
from tarmac.session import stored

#: Detail fields the mart is made of, with their names in it.
NAMES = {"AGENCY_CODE_NUMBER": "agency", "POINT_OF_SALE_TRADE_NAME": "agency_name", "AGENCY_CITY": "agency_city",
         "TICKETING_CARRIER_VALIDATING_SUPP_CODE": "carrier", "ORIGIN_AIRPORT_CITY_CODE": "origin",
         "DESTINATION_AIRPORT_CITY_CODE": "destination", "DATE_OF_ISSUE": "issue_date", "FARE_AMOUNT": "FARE_AMOUNT"}
FIELDS = tuple(NAMES)
#: The columns that tell a dimension's rows apart.
DIMENSIONS = {"agency": ["agency"], "carrier": ["carrier"], "route": ["origin", "destination"], "issue_date": ["issue_date"]}
FACTS = "coupon_sales"


def _table(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def build(coupons: DataFrame, path: str) -> None:
    """Write all tables of the mart for coupons with ``FIELDS`` and ``_order``, the order of their arrival."""
    spark = coupons.sparkSession
    plain = ("DATE_OF_ISSUE", "FARE_AMOUNT")
    coupons = stored(coupons.select("TICKET_ID", "COUPON_NUMBER", "_order", *[
        (F.col(c) if c in plain else trimmed_code(c)).alias(name) for c, name in NAMES.items()]), "mart-coupons")
    facts = coupons
    for name, columns in DIMENSIONS.items():
        members = coupons.groupBy(*columns)
        members = members.agg(F.max_by(F.struct("agency_name", "agency_city"), "_order").alias("_latest")).select(
            *columns, "_latest.*") if name == "agency" else members.agg(F.count("*").alias("_n")).drop("_n")
        key = f"{name}_key"
        global_rank(members, [F.asc(c) for c in columns], key).write.parquet(_table(path, name))
        written = spark.read.parquet(_table(path, name)).select(key, *[F.col(c).alias(f"_{c}") for c in columns])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
        facts = facts.join(written, same).drop(*[f"_{c}" for c in columns])
    facts.select("TICKET_ID", "COUPON_NUMBER", *[f"{name}_key" for name in DIMENSIONS], "FARE_AMOUNT").write.parquet(
        _table(path, FACTS))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The facts with what all dimensions say of them."""
    rows = spark.read.parquet(_table(path, FACTS))
    for name in DIMENSIONS:
        rows = rows.join(spark.read.parquet(_table(path, name)), f"{name}_key")
    return rows.select("TICKET_ID", "COUPON_NUMBER", "agency", "agency_name", "agency_city", "carrier", "origin",
                       "destination", "issue_date", "FARE_AMOUNT")
