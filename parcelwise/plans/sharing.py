"""Copies of tables for people outside, without personal data.

Phone numbers become tokens that still link rows: a keyed hash (HMAC with SHA-256) of the last ten
digits. A plain hash would not do, because all ten-digit numbers can be tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that hold phone numbers, and those left out: people's names, addresses, birth dates, free text and the like.
PHONES = {"sale_order": ["customer_phone"], "customer_customer": ["phone"],
          "rider_riderregistration": ["phone", "alternate_phone"]}
PERSONAL = {
    "sale_order": ["driver_name", "from_address", "to_address", "customer_comment", "customer_feedback",
                   "driver_comment"],
    "customer_customer": ["name", "email"],
    "rider_riderregistration": ["name", "email", "address", "date_of_birth", "nominee_date_of_birth", "updated_by",
                                "vendor_name", "vehicle_number", "blood_group"],
}
DIGITS = 10
HASH_BLOCK = 64


def keyed_hash(message: Column, secret: str) -> Column:
    """HMAC with SHA-256 of a text, as hexadecimal digits."""
    key = secret.encode()
    if len(key) > HASH_BLOCK:
        raise ValueError(f"a secret has {HASH_BLOCK} bytes at most")
    key = key.ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def phone_token(phone: str | Column, secret: str) -> Column:
    """The same token for the same last ten digits; NULL for a text with fewer digits."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= DIGITS, keyed_hash(F.right(digits, F.lit(DIGITS)), secret))


def without_personal_data(table: DataFrame, name: str, secret: str) -> DataFrame:
    """All rows of a source table without personal columns; each phone column gives a ``..._token`` column."""
    tokens = [phone_token(c, secret).alias(f"{c}_token") for c in PHONES[name]]
    return table.select("*", *tokens).drop(*PHONES[name], *PERSONAL[name])
