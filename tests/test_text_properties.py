"""Property checks: Spark cleaning equals a plain-Python version of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from moderato.functions import text as fn

# Pieces that exercise every rule; joined at random into made-up comments.
PIECES = ["@user_1", "@Việt", "#Top1", "# x", "http://a.b/c?d=1", "https://x.y", "HTTPS://X.Y",
          "ftp:///f", "www.site.vn", "awww", "AWWW", "an@example.com", "a@-b.com", "x.y@z.co",
          "Trời", "ĐẸP", "quá", "ơi", "b\u00e0n", "ba\u0300n", "für", "\U0001F602", "\u2764",
          "123", "100%", "!!!", '"', "'", "\\", " ", "  ", "\t", "\n", "\r", "\u00a0",
          "\u2028", "\u3000", "a", "Z", "_"]

# Java's '.' stops at these line terminators.
TERMINATORS = "\n\r\u0085\u2028\u2029"
URL_TAIL = r"[-\w+&@#/%=~|$?!:,.]*"
PY_URL = re.compile(r"(?:(?:https?|ftp|file):/{2,3})+" + URL_TAIL
                    + r"|(?:www[^" + TERMINATORS + r"])+" + URL_TAIL, re.ASCII)


def python_clean(s: str) -> str:
    s = re.sub(r"@\w{1,15}", "", s, flags=re.ASCII)
    s = re.sub(r"#(\w+)", r"\1", s, flags=re.ASCII)
    s = PY_URL.sub("", s)
    s = re.sub(r"[\w.-]+@[\w.-]+\.[a-zA-Z]+", "", s, flags=re.ASCII)
    s = s.lower()
    s = "".join(ch if ch in fn.ALPHABET else " " for ch in s)
    s = re.sub(" +", " ", s)
    return s.strip(" ")


comments = st.lists(st.sampled_from(PIECES), min_size=0, max_size=12).map("".join)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(comments, min_size=1, max_size=40))
def test_cleaning_matches_python_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(fn.cleaned_text("text")).collect()]
    assert got == [python_clean(t) for t in texts]
    letters = f"[{fn.ALPHABET}]+"
    for g in got:
        assert g == "" or re.fullmatch(f"{letters}( {letters})*", g)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(comments, min_size=1, max_size=40))
def test_sanitized_text_is_one_line_without_quotes(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(fn.sanitize_text("text")).collect()]
    for raw, g in zip(texts, got):
        assert not any(ch in g for ch in '\n\t\r"')
        assert g == raw.replace("\n", " ").replace("\t", " ").replace("\r", " ").replace(
            '"', "").strip()
