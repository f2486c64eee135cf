"""JSON parsing and serialization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_count,
    regexp_replace,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from wardcast.functions.numbers import as_column, evaluate_once

SNAPSHOT_DECIMALS = 8

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """Parse JSON into ``schema`` (a struct or a map of strings), returning null if any of the input is malformed.

    A field or array element of the wrong type becomes null without affecting the others. ``from_json`` cannot
    distinguish type mismatches from syntax errors, so records it marks corrupt fall back to the slower variant parser.
    """
    # Both parsers stop after the first value, so wrap the input between two sentinels that contain its digest. Input
    # that closes the array early, or opens another, would have to contain its own digest to pass validation.
    is_struct = schema.startswith("struct<")
    digest = md5(text)
    array_schema = (
        f"array<{schema.replace('<', '<_seal: string, ', 1) if is_struct else schema}>"
    )

    def parse_with_sentinels(checksum: Column) -> Column:
        sentinel = concat(lit('{"_seal":"'), checksum, lit('"}'))
        wrapped_json = concat(
            lit('{"values":['),
            sentinel,
            lit(","),
            as_column(text),
            lit(","),
            sentinel,
            lit("]}"),
        )
        parsed = from_json(
            wrapped_json, f"values {array_schema}, fault string", _STRICT_JSON_OPTIONS
        )
        fallback = try_variant_get(
            try_parse_json(wrapped_json), "$.values", array_schema
        )
        values = evaluate_once(
            parsed,
            lambda record: when(record["fault"].isNull(), record["values"]).otherwise(
                fallback
            ),
        )

        def extract_payload(elements: Column) -> Column:
            sentinels_match = (get(elements, 0)["_seal"] == checksum) & (
                get(elements, 2)["_seal"] == checksum
            )
            return when(
                sentinels_match,
                get(elements, 1).dropFields("_seal") if is_struct else get(elements, 1),
            )

        return evaluate_once(values, extract_payload)

    return evaluate_once(digest, parse_with_sentinels)


def is_flat_json(text: Column | str) -> Column:
    """Check that a JSON object string contains no nested objects or arrays."""
    return regexp_count(regexp_replace(text, _JSON_STRING, ""), lit(r"[{\[]")) == 1


def feature_snapshot(feature_cols: Sequence[str]) -> Column:
    """Serialize the row's features as a JSON object with sorted keys and nulls for missing values.

    Numbers are rounded so that features differing only by floating-point noise serialize identically.
    """

    def normalize_feature(name: str) -> Column:
        value = col(name).cast("double")
        return when(
            F.abs(value) < float("inf"), F.round(value, SNAPSHOT_DECIMALS)
        ).alias(name)

    return to_json(
        struct(*map(normalize_feature, sorted(feature_cols))),
        {"ignoreNullFields": "false"},
    )


def feature_hash(snapshot: Column | str) -> Column:
    """Return the MD5 hash of a feature snapshot."""
    return md5(snapshot)
