"""Edge cases of the text cleaning and export sanitizing expressions."""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql import functions as F

from moderato.functions import text as fn
from moderato.operators.cleaning import clean_text


def _apply(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    return [r[0] for r in df.select(expr(F.col("text"))).collect()]


CLEANING = [
    ("Trời ĐẸP quá!!! 100%", "trời đẹp quá"),
    ("@user_1 chào", "chào"),
    ("@abcdefghijklmnopqr", "pqr"),
    ("@Việt ơi", "ệt ơi"),
    ("a#Top1 nhé", "atop nhé"),
    ("xem https://example.com/a?b=1 đi", "xem đi"),
    ("HTTP://EXAMPLE.COM", "http example com"),
    ("awww nice song", "a song"),
    ("AWWW nice", "awww nice"),
    ("an@example.com", "an com"),
    ("a@-b.com ok", "ok"),
    ("bàn", "ba n"),
    ("für", "f r"),
]


@pytest.mark.parametrize("raw,expected", CLEANING)
def test_cleaning_examples(spark, raw, expected):
    assert _apply(spark, fn.cleaned_text, [raw]) == [expected]


def test_rows_that_clean_to_nothing_are_dropped(spark):
    df = spark.createDataFrame([("❤❤",), ("123",), ("",), (None,), ("ok",)], "text string")
    assert [r.text for r in clean_text(df).collect()] == ["ok"]


def test_cleaned_text_holds_only_alphabet_and_single_spaces(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/comment_feed.parquet")
    cleaned = clean_text(feed)
    bad = cleaned.where(~F.col("text").rlike(f"^[{fn.ALPHABET}]+( [{fn.ALPHABET}]+)*$"))
    assert bad.count() == 0


def test_cleaning_is_not_idempotent_for_stretched_words(spark):
    once = _apply(spark, fn.cleaned_text, ["AWWW nice"])[0]
    twice = _apply(spark, fn.cleaned_text, [once])[0]
    assert (once, twice) == ("awww nice", "a")


def test_single_steps(spark):
    assert _apply(spark, fn.strip_mentions, ["x @ab y", "@ z"]) == ["x  y", "@ z"]
    assert _apply(spark, fn.unwrap_hashtags, ["a#Top1 nhé", "# x", "x#"]) == [
        "aTop1 nhé", "# x", "x#"]
    assert _apply(spark, fn.strip_emails, ["an@example.com", "a@-b.com ok"]) == ["", " ok"]
    assert _apply(spark, fn.strip_urls, ["HTTPS://x.y", "awww nice song"]) == [
        "HTTPS://x.y", "a song"]
    assert _apply(spark, fn.collapse_spaces, ["a   b\t\tc"]) == ["a b\t\tc"]
    assert _apply(spark, fn.trim_text, ["  a  "]) == ["a "]
    assert _apply(spark, fn.lowercase_text, ["ĐẸP"]) == ["đẹp"]


def test_alphabet_has_26_ascii_and_67_other_letters():
    assert len(fn.ALPHABET) == 93
    assert sum(1 for ch in fn.ALPHABET if ch.isascii()) == 26


def test_sanitize_for_export(spark):
    values = [' a\r\n"b"\t ', " x　", "x\u001f", "tail\\", None, '""']
    assert _apply(spark, fn.sanitize_text, values) == ["a  b", "x", "x", "tail\\", None, ""]


@pytest.mark.parametrize("text", ["a" * 1_000_000, "a@" * 500_000, "a@" + "b" * 1_000_000, "a.b-" * 250_000 + "@x.y"])
def test_long_words_are_cleaned_in_linear_time(spark, text):
    start = time.monotonic()
    _apply(spark, fn.strip_emails, [text])
    assert time.monotonic() - start < 20


def test_addresses_that_touch_each_other(spark):
    texts = ["a@b.com-x@y.z", "a@b.c@d.e", "é.a@b.co", "a@b.com1@c.de", "x@y", "@a.b", "..@..a"]
    plain = re.compile(r"[\w.-]+@[\w.-]+\.[a-zA-Z]+", re.ASCII)
    assert _apply(spark, fn.strip_emails, texts) == [plain.sub("", t) for t in texts]


def test_every_character_is_cleaned_as_by_single_steps(spark):
    texts = [f"a{chr(c)}b  {chr(c)}" for c in [*range(1, 0x2100), 0xFB01, 0x1F600]]
    steps = lambda c: fn.trim_text(fn.collapse_spaces(fn.keep_alphabet(fn.lowercase_text(c))))
    unmarked = [t for t in texts if not set(t) & set("@#")]
    assert _apply(spark, fn.cleaned_text, unmarked) == _apply(spark, steps, unmarked)
    other = lambda c: fn.trim_text(fn.collapse_spaces(fn.keep_alphabet(fn.lowercase_text(c), "abcж\x85 1")))
    assert _apply(spark, lambda c: fn.cleaned_text(c, "abcж\x85 1"), unmarked) == _apply(spark, other, unmarked)
