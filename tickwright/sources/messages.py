"""The feed's wire format: one UTF-8 JSON object with `stock`, `price` and `timestamp` per message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.numeric import ColumnOrName, as_column, is_finite
from tickwright.functions.order import arrival_order
from tickwright.functions.times import from_epoch_seconds, to_epoch_seconds
from tickwright.plans.projections import with_fields_once

WIRE_PRICE_DECIMALS = 2

# Epoch seconds stay below this until the year 2286, so larger values must be in a different unit.
MAX_EPOCH_SECONDS = 1e10

# Rejection reasons, in validation order.
EMPTY = "EMPTY"
MALFORMED = "MALFORMED"
BAD_STOCK = "BAD_STOCK"
BAD_PRICE = "BAD_PRICE"
BAD_TIME = "BAD_TIME"

_PAYLOAD_TEXT_SQL = "cast(payload AS string)"
_JSON_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_PLAIN_MESSAGE_PATTERN = rf'\A\{{"stock": ?+"[^"\\\x00-\x1f]*+", ?+"price": ?+{_JSON_NUMBER_PATTERN}, ?+"timestamp": ?+{_JSON_NUMBER_PATTERN}\}}\z'

# Outside string literals, infinity must be written as Infinity or -Infinity. Spark's parser accepts other forms too.
_STANDARD_INFINITY_PATTERN = (
    r'(?s)\A(?:[^"I+]++|"(?:[^"\\]++|\\.)*+"|Infinity|\+(?!I))*+\z'
)

_WRAPPED_MESSAGE_SCHEMA = "items array<struct<stock: {0}, price: {0}, timestamp: {0}, seal: {0}>>, damage string"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "damage",
    "maxNestingDepth": "2147483647",
}

# Payloads up to this size have at most 1,000 nesting levels, which is safe to parse recursively.
_SHALLOW_PAYLOAD_BYTES = 2000


def is_epoch_seconds(value: ColumnOrName) -> Column:
    """Check whether a value is a plausible tick timestamp in epoch seconds."""
    value = as_column(value)
    return (value >= 0) & (value < MAX_EPOCH_SECONDS)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate messages, adding `stock`, `price`, `ts` and a rejection `reason` (null if valid).

    Only rejected messages retain their payload, so the result is cheap to cache or store. Nearly all
    messages use the standard producer format and take a string-splitting fast path that skips the JSON parser.
    """
    is_plain = F.col("is_plain")
    fields = F.when(is_plain, _extract_plain_fields()).otherwise(
        _extract_wrapped_fields()
    )
    classified_df = messages.withColumn(
        "is_plain", F.expr(_PAYLOAD_TEXT_SQL).rlike(_PLAIN_MESSAGE_PATTERN)
    )
    wrapped_df = classified_df.withColumn(
        "sealed", F.when(~is_plain, _parse_wrapped_payload())
    )
    parsed_df = with_fields_once(wrapped_df, fields).drop("is_plain", "sealed")
    checks = {
        EMPTY: F.length("payload") > 0,
        MALFORMED: F.col("complete"),
        BAD_STOCK: F.col("stock") != "",
        BAD_PRICE: is_finite("price"),
        BAD_TIME: is_epoch_seconds("timestamp"),
    }
    validated_df = parsed_df.withColumns(
        {
            "reason": F.coalesce(
                *(
                    F.when(is_valid, None).otherwise(reason)
                    for reason, is_valid in checks.items()
                )
            ),
            "ts": F.when(checks[BAD_TIME], from_epoch_seconds("timestamp")),
        }
    )
    return validated_df.withColumn(
        "payload", F.expr("if(reason IS NULL, NULL, payload)")
    ).drop("complete", "timestamp")


def select_valid_ticks(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select valid ticks from parsed messages, with the offset as `seq` and any `extra_cols`.

    For partitioned topics, the columns required by `arrival_order` are also included.
    """
    passthrough_cols = dict.fromkeys(
        name for name in (*extra_cols, *arrival_order(parsed_df)) if name != "seq"
    )
    return parsed_df.filter("reason IS NULL").selectExpr(
        "msg_offset AS seq", "stock", "price", "ts", *passthrough_cols
    )


def select_rejected_messages(parsed_df: DataFrame) -> DataFrame:
    """Select rejected messages for quarantine, with their broker metadata, reason and original payload."""
    rejected_df = with_partition(parsed_df.filter("reason IS NOT NULL"))
    return rejected_df.select(
        "msg_partition", "msg_offset", "broker_ts", "reason", "payload"
    )


def with_partition(df: DataFrame) -> DataFrame:
    """Ensure messages or ticks have a `msg_partition` column, defaulting to 0 for single-partition topics."""
    return (
        df
        if "msg_partition" in df.columns
        else df.withColumn("msg_partition", F.lit(0))
    )


def decode_ticks(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Decode batch or streaming messages into ticks, dropping invalid messages."""
    return select_valid_ticks(parse_messages(messages), *extra_cols)


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Encode ticks as messages, keyed by stock so the broker routes each stock to a single partition."""
    body = F.struct(
        "stock",
        F.round("price", WIRE_PRICE_DECIMALS).alias("price"),
        to_epoch_seconds("ts").alias("timestamp"),
    )
    return ticks.select(
        F.col("seq").alias("msg_offset"),
        F.current_timestamp().alias("broker_ts"),
        F.to_json(body).cast("binary").alias("payload"),
        F.col("stock").alias("key"),
    )


def _extract_plain_fields() -> Column:
    """Extract the fields of a payload that matches `_PLAIN_MESSAGE_PATTERN`."""
    return F.expr(
        f"""struct(
            is_valid_utf8({_PAYLOAD_TEXT_SQL}) AS complete,
            substring_index(substring_index({_PAYLOAD_TEXT_SQL}, '"', 4), '"', -1) AS stock,
            try_cast(substring_index(substring_index({_PAYLOAD_TEXT_SQL}, ':', -2), ',', 1) AS double) AS price,
            try_cast(substring_index(substring_index({_PAYLOAD_TEXT_SQL}, ':', -1), '}}', 1) AS double) AS timestamp)"""
    )


def _parse_wrapped_payload() -> Column:
    """Parse the payload wrapped in an array between two sentinels that contain its hash.

    Spark's parser stops after one JSON value and ignores trailing content. Both sentinels parse
    intact only if the payload is exactly one value.

    Variants preserve each field's JSON type, whereas a typed schema would coerce 12 to the stock "12". Extra fields
    are skipped at any depth, but variants are built recursively. Large payloads are therefore parsed with string
    fields first, which rejects fields nested more than 1,000 levels deep before they can overflow the stack.
    """
    sentinel_sql = """'{"seal":', xxhash64(payload), '}'"""
    wrapped_json = F.expr(
        f"""concat('{{"items":[', {sentinel_sql}, ',', {_PAYLOAD_TEXT_SQL}, ',', {sentinel_sql}, ']}}')"""
    )

    def parse_as(field_type: str) -> Column:
        return F.from_json(
            wrapped_json, _WRAPPED_MESSAGE_SCHEMA.format(field_type), _PARSER_OPTIONS
        )

    is_safe_depth = (F.length("payload") <= _SHALLOW_PAYLOAD_BYTES) | parse_as(
        "string"
    ).damage.isNull()
    return F.when(
        F.expr(_PAYLOAD_TEXT_SQL).rlike(_STANDARD_INFINITY_PATTERN) & is_safe_depth,
        parse_as("variant"),
    )


def _extract_wrapped_fields() -> Column:
    """Extract the payload fields from the `sealed` column. Fields with the wrong JSON type become null."""

    def build_sentinel_check(index: int) -> str:
        return (
            f"try_cast(get(sealed.items, {index}).seal AS bigint) = xxhash64(payload)"
        )

    def build_field_sql(name: str, sql_type: str, type_predicate: str) -> str:
        value = f"get(sealed.items, 1).{name}"
        return f"if(schema_of_variant({value}) {type_predicate}, try_cast({value} AS {sql_type}), NULL) AS {name}"

    return F.expr(
        f"""struct(
            is_valid_utf8({_PAYLOAD_TEXT_SQL}) AND sealed.damage IS NULL AND {build_sentinel_check(0)} AND {build_sentinel_check(2)}
                AND get(sealed.items, 1) IS NOT NULL AS complete,
            {build_field_sql("stock", "string", "= 'STRING'")},
            {build_field_sql("price", "double", "NOT IN ('STRING', 'BOOLEAN')")},
            {build_field_sql("timestamp", "double", "NOT IN ('STRING', 'BOOLEAN')")})"""
    )
