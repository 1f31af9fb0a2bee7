"""A fare estimate learned from decoded coupons, trained and scored with Spark ML.

The model predicts the logarithm of the fare from distance, cabin, booking class,
marketing carrier, stopover and how far ahead of the flight the ticket was issued; fares
are close to multiplicative in these factors, so a linear model in log space fits them
with few parameters and trains in a single distributed pass. Amount fields are never
used as features, because they derive from the fare itself.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import fields as R

#: Detail fields the features and the label are computed from.
INPUT_FIELDS = ("KILOMETRES_BETWEEN_AIRPORT_PAIRS", "MILEAGE_BETWEEN_CITY_PAIRS", "FLIGHT_DATE", "DATE_OF_ISSUE",
                "COUPON_NUMBER", "DOMINANT_CABIN_CLASS", "RESERVATION_BOOKING_DESIGNATOR", "CARRIER_CODE",
                "STOPOVER_CODE", "ORIGIN_AIRPORT_CITY_CODE", "DESTINATION_AIRPORT_CITY_CODE", "FARE_AMOUNT")
CATEGORICAL = ["cabin", "booking_class", "carrier", "stopover", "route"]
NUMERIC = ["log_km", "log_miles", "advance_days", "log_advance", "coupon"]


def _category(c) -> F.Column:
    """A categorical feature value; blank codes become one explicit category."""
    return F.when(F.length(c) > 0, c).otherwise(F.lit("(blank)"))


def fare_features(details: DataFrame) -> DataFrame:
    """Model features of each detail (plus source, line_number, issue date and the fare label)."""
    km = R.padded_int("KILOMETRES_BETWEEN_AIRPORT_PAIRS")
    miles = R.padded_int("MILEAGE_BETWEEN_CITY_PAIRS")
    advance = F.greatest(F.lit(0), F.coalesce(F.datediff("FLIGHT_DATE", "DATE_OF_ISSUE"), F.lit(0)))
    return details.select(
        "source", "line_number", "DATE_OF_ISSUE", "FARE_AMOUNT",
        F.log1p(F.coalesce(km, F.lit(0))).alias("log_km"),
        F.log1p(F.coalesce(miles, F.lit(0))).alias("log_miles"),
        advance.cast("double").alias("advance_days"),
        F.log1p(advance).alias("log_advance"),
        F.coalesce(F.col("COUPON_NUMBER"), F.lit(0)).cast("double").alias("coupon"),
        _category(R.trimmed_code("DOMINANT_CABIN_CLASS")).alias("cabin"),
        _category(R.trimmed_code("RESERVATION_BOOKING_DESIGNATOR")).alias("booking_class"),
        _category(R.trimmed_code("CARRIER_CODE")).alias("carrier"),
        _category(R.trimmed_code("STOPOVER_CODE")).alias("stopover"),
        F.concat_ws("-", R.trimmed_code("ORIGIN_AIRPORT_CITY_CODE"),
                    R.trimmed_code("DESTINATION_AIRPORT_CITY_CODE")).alias("route"),
    )


def fit_fare_model(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit the log-fare model on featured rows with a positive fare."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                                  maxIter=50)
    labelled = train.where(F.col("FARE_AMOUNT") > 0).withColumn("label", F.log("FARE_AMOUNT"))
    return Pipeline(stages=[indexer, encoder, assembler, regression]).fit(labelled)


def predict_fares(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """source, line_number, predicted_fare (always positive)."""
    return model.transform(rows).select("source", "line_number", F.exp("prediction").alias("predicted_fare"))


def fare_estimate(details: DataFrame, split: date = date(2026, 3, 1)) -> DataFrame:
    """Train on coupons with a positive fare issued before ``split``; score those issued on or after it."""
    featured = fare_features(details).where(F.col("FARE_AMOUNT") > 0)
    train = featured.where(F.col("DATE_OF_ISSUE") < F.lit(split))
    score = featured.where(F.col("DATE_OF_ISSUE") >= F.lit(split))
    return predict_fares(fit_fare_model(train), score)
