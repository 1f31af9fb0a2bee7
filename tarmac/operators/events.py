"""Ticket events: JSON message values decoded strictly into typed columns.

A value is readable when it is valid UTF-8 and exactly one JSON object with all fields of ``EVENT``, each of
its type. Names are case-sensitive and other fields are ignored. Raw line breaks may stand inside texts,
other control characters not. A value with a field given twice is not readable, since it says two things.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.messages import PARTITION_KEY, duplicate_messages
from tarmac.session import stored

#: Output columns with the message field each comes from.
EVENT = {"event": "evt", "ticket": "tkt", "coupon": "cpn", "carrier": "carrier", "agency": "agency", "amount": "amt",
         "currency": "cur", "event_time": "at"}
AMOUNT = r"^-?[0-9]{1,16}([.][0-9]{1,2})?\z"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_value(text: Column, **options: str) -> Column:
    """The one JSON value that a text consists of, or NULL.

    Spark's parser stops after the first value, whatever follows. So the text is parsed as the first of two
    items of an array, of which the second is a digest that no text can hold of itself.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), F.sha2(text, 256), F.lit('"]')), "array<variant>",
                        STRICT | options)
    closed = F.try_variant_get(F.get(items, F.lit(1)), "$", "string") == F.sha2(text, 256)
    return F.when(closed & (F.size(items) == 2), F.get(items, F.lit(0)))


def _typed(value: Column, name: str, kind: str, as_type: str) -> Column:
    """A field of an object if it has the JSON type ``kind``, otherwise NULL."""
    found = F.try_variant_get(value, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(found) == kind, F.try_variant_get(found, "$", as_type))


def decoded(messages: DataFrame, value: str = "value") -> DataFrame:
    """The messages with a column for each of ``EVENT``, and ``readable``; without it all of them are NULL."""
    text = F.col(value).cast("string")
    # Line breaks as spaces mean the same between fields, and leave only other control characters to refuse.
    plain = json_value(F.translate(text, "\n\r", "  "))
    broken = F.contains(text, F.lit("\n")) | F.contains(text, F.lit("\r"))
    parsed = F.when(F.is_valid_utf8(text) & plain.isNotNull(),
                    F.when(broken, json_value(text, allowUnquotedControlChars="true")).otherwise(plain))
    found = messages.withColumn("_json", parsed)
    texts = {c: _typed(F.col("_json"), f, "STRING", "string") for c, f in EVENT.items() if c != "coupon"}
    fields = texts | {
        "coupon": _typed(F.col("_json"), EVENT["coupon"], "BIGINT", "int"),
        "amount": F.when(texts["amount"].rlike(AMOUNT), texts["amount"].cast("decimal(18,2)")),
        "event_time": F.when(texts["event_time"].rlike(TIME),
                             F.try_to_timestamp(texts["event_time"], F.lit("yyyy-MM-dd'T'HH:mm:ssX")))}
    found = found.select(*messages.columns, F.struct(*[fields[c].alias(c) for c in EVENT]).alias("_event"))
    whole = F.lit(True)
    for c in EVENT:
        whole = whole & F.col(f"_event.{c}").isNotNull()
    return found.select(*messages.columns, *[F.when(whole, F.col(f"_event.{c}")).alias(c) for c in EVENT],
                        whole.alias("readable"))


def first_copies(log: DataFrame) -> DataFrame:
    """Messages that have a value and are not a producer's retry of the message before."""
    retries = stored(duplicate_messages(log).select(*PARTITION_KEY, "offset"), "retries")
    return log.where(F.col("value").isNotNull()).join(retries, [*PARTITION_KEY, "offset"], "left_anti")
