"""Parse raw weather API responses: JSON objects whose ``daily`` field contains parallel arrays."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, coalesce, col, posexplode, when

from wardcast.functions.dates import parse_day
from wardcast.functions.documents import parse_json_strict
from wardcast.functions.numbers import to_number
from wardcast.settings import WEATHER_FIELDS

HTTP_OK = 200

_FIELDS = tuple(chain.from_iterable(WEATHER_FIELDS.values()))
_MEASURE_ARRAYS = ", ".join(f"{field}: array<double>" for field in _FIELDS)
BODY_SCHEMA = f"struct<daily: struct<time: array<string>, {_MEASURE_ARRAYS}>>"


def parse_responses(payloads_df: DataFrame) -> DataFrame:
    """Replace each payload's ``body`` with a parsed ``answer`` struct, null for failed requests or malformed JSON."""
    response = when(
        col("http_status") == HTTP_OK, parse_json_strict("body", BODY_SCHEMA)
    )
    return payloads_df.withColumn("answer", response).drop("body")


def get_invalid_responses(responses_df: DataFrame) -> DataFrame:
    """Return the distinct parsed responses that fail validation, with a rejection ``reason``."""
    reason = (
        when(~col("http_status").eqNullSafe(HTTP_OK), "request failed")
        .when(col("answer").isNull(), "body is not a complete JSON object")
        .when(col("answer.daily.time").isNull(), "body has no list of days")
    )
    return (
        responses_df.withColumn("reason", reason)
        .drop("answer")
        .dropna(subset="reason")
        .distinct()
    )


def answer_days(responses_df: DataFrame) -> DataFrame:
    """Explode each parsed response into one row per valid date, with its zero-based array index in ``pos``.

    A measure is null if its array is missing or too short.
    """
    arrays = [
        coalesce(f"answer.daily.{field}", array()).alias(field) for field in _FIELDS
    ]
    entries = arrays_zip(col("answer.daily.time").alias("time"), *arrays)
    measures = [
        to_number(coalesce(*[f"entry.{field}" for field in fields])).alias(measure)
        for measure, fields in WEATHER_FIELDS.items()
    ]
    weather_date = parse_day(col("entry.time")).alias("weather_date")
    return (
        responses_df.select("*", posexplode(entries).alias("pos", "entry"))
        .select(
            "payload_id",
            "pos",
            "location_id",
            "endpoint",
            "fetched_at",
            weather_date,
            *measures,
        )
        .dropna(subset="weather_date")
    )
