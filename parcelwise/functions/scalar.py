"""Scalar column functions: code decoding, labels, money and calendar helpers.

All are built from native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwise.functions.cleaning import SENTINELS

# Delivery order status codes of the DMS and their report labels; other codes have no label.
ORDER_STATUS_LABELS = {
    1: "New",
    2: "Accepted",
    3: "Picked up",
    4: "Delivered",
    5: "Cancelled",
    6: "Undelivered",
    7: "Returned to warehouse",
    8: "Returned to sender",
    9: "Returned to another address",
    10: "Scheduled",
}

# DMS payment mode codes and labels; there is no code 4, and anything unlisted is 'Unknown'.
PAYMENT_MODE_LABELS = {
    1: "Cash on Pickup",
    2: "Online",
    3: "Cash on Delivery",
    5: "Credit",
    6: "Wallet",
}
PAYMENT_MODE_FALLBACK = "Unknown"

# Rider registration enums: vehicle category (other codes shown as their number),
# delivery-executive category and delivery mode (other codes are 'UNKNOWN').
VEHICLE_CATEGORY_LABELS = {1: "2-wheeler", 2: "3-wheeler", 3: "4-wheeler"}
DE_CATEGORY_LABELS = {1: "LIVE", 2: "DEDICATED"}
DELIVERY_MODE_LABELS = {1: "HYPERLOCAL", 2: "COURIER"}
RIDER_ENUM_FALLBACK = "UNKNOWN"

# Attendance idle labels.
HAS_ORDERS = "Has Orders"
NO_ORDERS = "No Orders"

CODE_AS_TEXT = object()
"""Fallback marker for :func:`decode_enum`: an unlisted code is shown as its decimal text."""


def decode_enum(code: Column | str, labels: Mapping[int, str], fallback=None) -> Column:
    """Map integer codes to labels, like a SQL simple ``CASE``.

    ``fallback`` is used for unlisted codes and NULL: ``None`` gives NULL, a string
    gives that constant, and :data:`CODE_AS_TEXT` gives the code as text (NULL stays NULL).
    """
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for value, label in labels.items():
        expr = (F.when(code == F.lit(value), F.lit(label)) if expr is None
                else expr.when(code == F.lit(value), F.lit(label)))
    if fallback is CODE_AS_TEXT:
        other = code.cast("string")
    elif fallback is None:
        other = F.lit(None).cast("string")
    else:
        other = F.lit(fallback)
    return expr.otherwise(other)


def order_status_label(code: Column | str) -> Column:
    return decode_enum(code, ORDER_STATUS_LABELS)


def payment_mode_label(code: Column | str) -> Column:
    return decode_enum(code, PAYMENT_MODE_LABELS, PAYMENT_MODE_FALLBACK)


def presence_label(key: Column | str, yes: str = HAS_ORDERS, no: str = NO_ORDERS) -> Column:
    """``no`` when an outer-joined key is NULL, else ``yes``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(key.isNull(), F.lit(no)).otherwise(F.lit(yes))


def round_money(col: Column, scale: int = 2, precision: int = 18) -> Column:
    """Round half away from zero to ``scale`` places and store as ``decimal(precision, scale)``."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def decimal_ratio(num: Column, den: Column) -> Column:
    """Exact quotient of two decimal sums, kept wide enough that rounding to cents is exact.

    Dividing two wide decimals keeps only 6 fractional digits in Spark; casting both
    sides to ``decimal(28,4)`` first keeps the quotient's scale above 10.
    """
    return F.try_divide(num.cast("decimal(28,4)"), den.cast("decimal(28,4)"))


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    col = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(col), "month")


def week_start(col: Column | str) -> Column:
    """The Monday that starts the week of a date or timestamp."""
    col = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(col), "week")


def weekday_name(date: Column | str) -> Column:
    """English weekday name, initial capital, blank-padded to 9 characters ('Monday   ')."""
    date = F.col(date) if isinstance(date, str) else date
    return F.rpad(F.date_format(date, "EEEE"), 9, " ")


def localized_text(json_text: Column | str, locale: str = "en_US") -> Column:
    """The ``locale`` entry of a language-to-name JSON object; NULL when missing or null."""
    json_text = F.col(json_text) if isinstance(json_text, str) else json_text
    return F.get_json_object(json_text, f"$.{locale}")


def localized_name(json_text: Column | str, locale: str = "en_US") -> Column:
    """The ``locale`` entry of a language-to-name JSON object, or else that of the first language that has a name.

    Languages are taken in code-point order. Entries that are not text, and the sentinels, are
    no names. Text that is not one valid JSON object gives NULL.
    """
    json_text = F.col(json_text) if isinstance(json_text, str) else json_text
    # the parser ignores what follows a value, but not inside a list
    parsed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), json_text, F.lit("]"))), "$", "array<variant>")
    languages = F.try_variant_get(F.when(F.size(parsed) == 1, F.get(parsed, 0)), "$", "map<string,variant>")
    names = F.transform_values(languages, lambda _, name: F.when(
        F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string")))
    names = F.map_filter(names, lambda _, name: name.isNotNull() & ~name.isin(list(SENTINELS)))
    first = F.array_min(F.map_keys(names))
    return F.coalesce(F.try_element_at(names, F.lit(locale)), F.try_element_at(names, first))


def truncate_to_second(ts: Column | str) -> Column:
    """Cut a timestamp to whole seconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("second", ts).cast("timestamp_ntz")
