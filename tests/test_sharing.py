"""Tables shared without personal data: tokens against Python's own keyed hash."""

import hashlib
import hmac

import pytest

from parcelwise.jobs import warehouse
from parcelwise.plans import sharing
from parcelwise.sources.tables import read_table


def token(digits, secret="pepper"):
    return hmac.new(secret.encode(), digits.encode(), hashlib.sha256).hexdigest()


def test_equal_numbers_have_equal_tokens(spark):
    # made-up phone numbers
    cases = {"+91 7255360886": "7255360886", "72553 60886": "7255360886", "0072553608-87x": "7255360887",
             "123456789": None, "": None, None: None, "\u0661234567890": None}
    df = spark.createDataFrame([(text,) for text in cases], "phone string")
    for secret in ("pepper", "x" * 64):
        got = {r.phone: r.token for r in df.select("phone", sharing.phone_token("phone", secret).alias("token")).collect()}
        assert got == {text: digits and token(digits, secret) for text, digits in cases.items()}
    with pytest.raises(ValueError, match="64"):
        sharing.phone_token("phone", "x" * 65)


def test_shared_tables_keep_all_rows_and_no_personal_column(spark, small_dir):
    for name in sharing.PHONES:
        table = read_table(spark, small_dir, name)
        shared = sharing.without_personal_data(table, name, "pepper")
        assert shared.count() == table.count()
        assert not set(shared.columns) & {*sharing.PERSONAL[name], *sharing.PHONES[name]}
        assert set(sharing.PERSONAL[name]) | set(sharing.PHONES[name]) < set(table.columns)
    same = [{tuple(r) for r in warehouse.share_without_personal_data(spark, small_dir, secret).collect()}
            for secret in ("a", "a", "b")]
    assert same[0] == same[1] != same[2]
