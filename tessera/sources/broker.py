"""Broker messages: de-duplication of redeliveries and parsing of the three topics.

* ``orders``: ``ORDER_ID IP CATEGORY PRODUCT PRICE`` separated by single spaces.
* ``applog``: bike-app JSON events, the message key naming the kind of event.
* ``weblog``: ``PREFIX>>>user,product,action,epoch_ms``.

``(topic, partition, offset)`` identifies a message; a redelivery repeats all its columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.functions.text import split_keep_inner

MESSAGE_ID = ["topic", "partition", "offset"]

# A price: optional minus, digits, optional dot and digits.
PRICE_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def unique_messages(df: DataFrame, within: str | None = None) -> DataFrame:
    """Each message once, however often it was delivered.

    On a stream, plain de-duplication remembers every message id.  With ``within`` (for
    example ``"7 days"``) ids are forgotten once the broker-time watermark has passed them by
    that much: state stays bounded, but a redelivery later than that counts again and rows
    older than the watermark are dropped."""
    if within is None:
        return df.dropDuplicates(MESSAGE_ID)
    return df.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(MESSAGE_ID)


def parse_order_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ip, category, price (decimal(18,2)) and ``counted`` to order messages.  A message
    counts when it has at least five fields and field 4 is a plain decimal number.

    The fields leave through a generator: otherwise Spark splits the text anew for every use of a field."""
    df = df.withColumn("_fields", F.explode(F.array(split_keep_inner(value, " "))))
    f = F.col("_fields")
    price_t = F.try_element_at(f, F.lit(5))
    counted = F.coalesce((F.size(f) >= 5) & price_t.rlike(PRICE_PATTERN), F.lit(False))
    return df.withColumns({
        "ip": F.try_element_at(f, F.lit(2)),
        "category": F.try_element_at(f, F.lit(3)),
        "price": F.when(counted, price_t.try_cast("decimal(18,2)")),
    }).withColumn("counted", counted & F.col("price").isNotNull()).drop("_fields")


def counted_orders(messages: DataFrame, within: str | None = None) -> DataFrame:
    """Unique, parseable order messages with ip, category and price."""
    orders = unique_messages(messages.where(F.col("topic") == "orders"), within)
    return parse_order_messages(orders).where("counted")


# Fields of bike-app events, all read as text first and typed afterwards.
APPLOG_FIELDS = ["date", "phoneNum", "type", "amount", "lat", "log", "deposit", "name", "idNum", "code", "ttl",
                 "province", "city", "district"]
_APPLOG_SCHEMA = StructType([StructField(n, StringType()) for n in APPLOG_FIELDS])


def trim_space(value: Column) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def is_json_object(value: Column) -> Column:
    """True when the text is one complete JSON object, with nothing but white space around it."""
    single = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1  # more text behind an object breaks the array
    return F.coalesce(F.json_object_keys(value).isNotNull() & single, F.lit(False))


def parse_applog(messages: DataFrame) -> DataFrame:
    """Unique applog messages split into accepted events (typed columns) and ``accepted``
    flag; numbers given as JSON numbers or numeric strings become doubles, anything else null."""
    app = unique_messages(messages.where(F.col("topic") == "applog"))
    ok = is_json_object(F.col("value"))
    j = F.from_json(F.col("value"), _APPLOG_SCHEMA)
    number = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"  # the cast alone takes 12d and NaN too
    num = lambda c: F.when(F.col(f"_j.{c}").rlike(number), F.trim(F.col(f"_j.{c}")).try_cast("double"))
    parsed = app.withColumn("accepted", ok).withColumn("_j", F.when(ok, j))
    return parsed.select(
        "partition", "offset", "key", "value", "timestamp", "accepted",
        F.col("key").alias("kind"),
        F.col("_j.date").try_cast("timestamp").alias("event_time"),
        trim_space(F.col("_j.phoneNum")).alias("phone"),
        F.col("_j.type").alias("pay_type"),
        num("amount").alias("amount"), num("lat").alias("lat"), num("log").alias("lng"),
        num("deposit").alias("deposit"),
        F.col("_j.name").alias("name"), F.col("_j.idNum").alias("id_num"), F.col("_j.code").alias("code"),
        F.trim(F.col("_j.ttl")).try_cast("int").alias("ttl"),
        F.col("_j.province").alias("province"), F.col("_j.city").alias("city"),
        F.col("_j.district").alias("district"))


APPLOG_COLUMNS = ["partition", "offset", "kind", "event_time", "phone", "pay_type", "amount", "lat", "lng",
                  "deposit", "name", "id_num", "code", "ttl", "province", "city", "district"]


def applog_events(messages: DataFrame) -> DataFrame:
    """Accepted bike-app events as a typed table."""
    return parse_applog(messages).where("accepted").select(*APPLOG_COLUMNS)


MARKER = ">>>"


def strip_marker(value: Column, marker: str = MARKER) -> Column:
    """The text between the first marker and the next one (or the end) when the marker occurs,
    else the whole value."""
    return F.when(value.contains(marker), F.split_part(value, F.lit(marker), F.lit(2))).otherwise(value)
