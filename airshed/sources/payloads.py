"""Parsing of landed station-service answers.

A landed answer is accepted when the service replied 200 and the body is a
JSON object; everything else is quarantined with a reason. Parsing and
classification happen in one projection, so one scan of the landed table
feeds both the readings and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.parsing import parse_reading_date, parse_reading_number
from airshed.operators.evaluate import evaluate_once

S = T.StringType()

# The part of AQILast that gives the reading.
LAST_SCHEMA = T.StructType([T.StructField("date", S), T.StructField("PM25", T.StructType([T.StructField("aqi", S)]))])
# The fields of a snapshot document that the warehouse uses; the parser skips
# all others. Values are read as text, and an AQILast of another form is NULL,
# so no value of any type makes an object unreadable.
SNAPSHOT_SCHEMA = T.ArrayType(
    T.StructType([*[T.StructField(name, S) for name in ("stationID", "areaEN", "lat", "long", "_end")], T.StructField("AQILast", LAST_SCHEMA)])
)
# An object that is put after each body; it arrives as the second one only if the body is one whole object.
END_OF_BODY = "end of body"

ACCEPTED = "accepted"
NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
NOT_JSON = "not_json"
REJECT_REASONS = (NO_RESPONSE, HTTP_ERROR, NOT_JSON)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``outcome`` and the typed reading fields to every landed answer.

    Output columns: the landed columns plus ``outcome`` ('accepted' or a
    reject reason), ``station_code``, ``date``, ``value``, ``area``, ``lat_text``,
    ``long_text`` and ``measurements``, the JSON text of all pollutants. Reading
    fields are NULL for rejected rows.
    """
    body, status = F.col("body"), F.col("http_status")
    # Only answers with status 200 are parsed at all.
    whole = F.concat(F.lit("["), body, F.lit(f',{{"_end":"{END_OF_BODY}"}}]'))
    docs = F.when(status == 200, F.from_json(whole, SNAPSHOT_SCHEMA, {"allowSingleQuotes": "false"}))
    # One parse per answer, however many filters later test the parsed fields.
    parsed = evaluate_once(payloads, {"_docs": docs}).withColumn("_doc", F.get("_docs", F.lit(0)))
    # The text of all pollutants is read only where it is asked for.
    measurements = F.from_json("body", "AQILast string")["AQILast"]
    is_object = F.coalesce((F.size("_docs") == 2) & F.col("_doc").isNotNull() & (F.get("_docs", F.lit(1))["_end"] == END_OF_BODY), F.lit(False))
    outcome = (
        F.when(body.isNull(), F.lit(NO_RESPONSE))
        .when(status.isNull() | (status != 200), F.lit(HTTP_ERROR))
        .when(~is_object, F.lit(NOT_JSON))
        .otherwise(F.lit(ACCEPTED))
    )
    accepted = outcome == ACCEPTED
    return parsed.select(
        *[F.col(c) for c in payloads.columns],
        outcome.alias("outcome"),
        F.when(accepted, F.col("_doc.stationID")).alias("station_code"),
        F.when(accepted, parse_reading_date("_doc.AQILast.date")).alias("date"),
        F.when(accepted, parse_reading_number("_doc.AQILast.PM25.aqi")).alias("value"),
        F.when(accepted, F.col("_doc.areaEN")).alias("area"),
        F.when(accepted, F.col("_doc.lat")).alias("lat_text"),
        F.when(accepted, F.col("_doc.long")).alias("long_text"),
        F.when(accepted, measurements).alias("measurements"),
    )


def accepted_readings(parsed: DataFrame) -> DataFrame:
    """One reading per accepted answer: fetch_id, fetched_at, date, station_code, value."""
    return parsed.where(F.col("outcome") == ACCEPTED).select("fetch_id", "fetched_at", "date", "station_code", "value")


def rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: fetch_id, requested_id, http_status, error, reason."""
    return parsed.where(F.col("outcome") != ACCEPTED).select(
        "fetch_id", "requested_id", "http_status", "error", F.col("outcome").alias("reason")
    )
