"""Parse raw JSON messages from the alarm gateways."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultboard.functions.clock import interval_literal

# Variants preserve a value's JSON type, so 7 and "7" can be distinguished.
PAYLOAD_FIELDS = ("alarm_id", "source", "description", "priority", "activated_at")
PAYLOAD_SCHEMA = ", ".join(f"{name}: variant" for name in PAYLOAD_FIELDS)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)

VALID_STATUS = "ok"
ALARM_COLUMNS = (
    "alarm_id",
    "alarm_source_scada_short_name",
    "alarm_description",
    "alarm_priority_desc",
    "activated_at",
)


def parse_messages(feed: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each message and populate the alarm columns if it is ``ok``.

    Invalid messages get the first matching status of ``malformed``, ``bad_id``, ``no_source`` and
    ``bad_time``. Invalid payloads never raise an error.
    """
    body = F.col("body")
    values = (
        _get_if_type(body["alarm_id"], "BIGINT"),
        *(_get_if_type(body[name], "STRING") for name in PAYLOAD_FIELDS[1:]),
    )
    status = (
        F.when(body.isNull(), "malformed")
        .when(F.col("alarm_id").isNull(), "bad_id")
        .when(F.coalesce("alarm_source_scada_short_name", F.lit("")) == "", "no_source")
        .when(F.col("activated_at").isNull(), "bad_time")
        .otherwise(VALID_STATUS)
    )
    return (
        feed.withColumn("body", _parse_single_object(F.col("payload")))
        .withColumns(dict(zip(ALARM_COLUMNS, values, strict=True)))
        .withColumn("activated_at", _parse_utc_timestamp(F.col("activated_at")))
        .withColumn("status", status)
        .select(
            *feed.columns,
            "status",
            *(
                F.when(F.col("status") == VALID_STATUS, F.col(name)).alias(name)
                for name in ALARM_COLUMNS
            ),
        )
    )


def _parse_single_object(payload: Column) -> Column:
    """Parse the payload into a struct, or return null unless it is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the payload
    is wrapped in an array whose second element is a sentinel holding the payload's hash. The parser
    finds the sentinel in that position only if nothing follows the payload's object.
    """
    checksum = F.md5(payload)
    wrapped_json = F.concat(
        F.lit("["), payload, F.lit(',{"seal":"'), checksum, F.lit('"}]')
    )
    items = F.from_json(
        wrapped_json,
        f"array<struct<{PAYLOAD_SCHEMA}, seal: string>>",
        STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return F.when(F.get(parsed, 1)["seal"] == checksum, F.get(parsed, 0))

    return F.transform(F.array(items), unwrap_if_valid)[0]


def _get_if_type(value: Column, type_name: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == type_name,
        F.try_variant_get(value, "$", type_name),
    )


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset to UTC; other formats and invalid dates are null."""
    normalized = F.replace(text, F.lit("Z"), F.lit("+00:00"))
    local_ts = F.left(normalized, F.length(normalized) - 6).try_cast("timestamp_ntz")
    hours, minutes = (
        F.substring(normalized, pos, 2).try_cast("int") for pos in (-5, -2)
    )
    offset_sign = F.when(F.substring(normalized, -6, 1) == "-", -1).otherwise(1)
    utc_ts = local_ts - offset_sign * (hours * 60 + minutes) * interval_literal(
        minutes=1
    )
    return F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN) & F.year(utc_ts).between(1, 9999), utc_ts
    )
