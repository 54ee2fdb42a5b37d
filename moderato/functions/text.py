"""Column expressions that clean comment text.

Every function takes and returns a ``Column`` and compiles to built-in Spark
string expressions, so cleaning stays inside whole-stage code generation on
both batch and streaming plans. Java regular expressions are used as Spark
runs them: ``\\w`` is ASCII-only and ``.`` excludes line terminators.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A mention: '@' and 1 to 15 ASCII word characters.
MENTION_PATTERN = r"@\w{1,15}"
# A hashtag: '#' directly followed by ASCII word characters (kept).
HASHTAG_PATTERN = r"#(\w+)"
# A link: a scheme prefix or a 'www' plus any character, then a tail of URL characters.
URL_PATTERN = (r"(?:https?|ftp|file):/{2,3}[-\w+&@#/%=~|$?!:,.]*"
               r"|(?:www.)+[-\w+&@#/%=~|$?!:,.]*")
# An e-mail address: local part, '@', domain, '.', letters. It starts where a run of such characters
# starts or the last address ended, and the local part is never tried again shorter: linear time.
EMAIL_PATTERN = r"(?:\G|(?<![\w.-]))[\w.-]++@[\w.-]+\.[a-zA-Z]+"

# Vowels of the Vietnamese alphabet and the five tone marks they may carry
# (acute, grave, hook above, tilde, dot below).
VIETNAMESE_VOWELS = "aăâeêioôơuưy"
TONE_MARKS = "\u0301\u0300\u0309\u0303\u0323"


def vietnamese_alphabet() -> str:
    """The lower-case Vietnamese alphabet: a to z, đ, and every toned vowel.

    Built from the rule (bare vowels, each vowel with each tone, precomposed)
    so it holds the 26 ASCII letters and 67 other letters.
    """
    letters = [chr(c) for c in range(ord("a"), ord("z") + 1)]
    letters.append("đ")
    for vowel in VIETNAMESE_VOWELS:
        if vowel not in letters:
            letters.append(vowel)
        for tone in TONE_MARKS:
            letters.append(unicodedata.normalize("NFC", vowel + tone))
    return "".join(dict.fromkeys(letters))


ALPHABET = vietnamese_alphabet()


# White space stripped from both ends of exported text: the Unicode white space
# characters plus the four separator controls U+001C to U+001F.
EDGE_WHITESPACE = ("\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
                   "\\u2028\\u2029\\u202F\\u205F\\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_mentions(c: Column | str) -> Column:
    """Delete '@' and up to 15 ASCII word characters after it."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, "")


def unwrap_hashtags(c: Column | str) -> Column:
    """Delete the '#' of a hashtag and keep the tag word."""
    return F.regexp_replace(_col(c), HASHTAG_PATTERN, "$1")


def strip_urls(c: Column | str) -> Column:
    """Delete links (case-sensitive scheme or 'www' prefix plus URL tail)."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def strip_emails(c: Column | str) -> Column:
    """Delete e-mail addresses."""
    return F.regexp_replace(_col(c), EMAIL_PATTERN, "")


def lowercase_text(c: Column | str) -> Column:
    """Unicode lower case."""
    return F.lower(_col(c))


def keep_alphabet(c: Column | str, alphabet: str = ALPHABET) -> Column:
    """Replace every character outside ``alphabet`` with one space."""
    return F.regexp_replace(_col(c), f"[^{alphabet}]", " ")


def collapse_spaces(c: Column | str) -> Column:
    """Reduce each run of U+0020 spaces to one."""
    return F.regexp_replace(_col(c), " +", " ")


def trim_text(c: Column | str) -> Column:
    """Remove U+0020 spaces at both ends."""
    return F.trim(_col(c))


def keep_alphabet_words(c: Column | str, alphabet: str = ALPHABET) -> Column:
    """``keep_alphabet`` then ``collapse_spaces``, several times faster.

    Java tests a character against every range of a character class that lies above U+00FF. So the
    letters from U+0080 on are swapped for as many characters that follow each other from there,
    and back afterwards; text that holds such a character itself gets a space for it.
    """
    letters = "".join(ch for ch in dict.fromkeys(alphabet) if ord(ch) >= 0x80)
    codes = "".join(chr(0x80 + i) for i in range(len(letters)))
    foreign = "".join(ch for ch in codes if ch not in letters)
    plain = "".join(ch for ch in alphabet if ch < "\x80" and ch != " ")
    kept = "".join(f"\\x{{{ord(ch):X}}}" for ch in plain + codes)
    out = F.translate(_col(c), letters + foreign, codes + " " * len(foreign))
    return F.translate(F.regexp_replace(out, f"[^{kept}]+", " "), codes, letters)


def cleaned_text(c: Column | str, alphabet: str = ALPHABET) -> Column:
    """The shared cleaning chain, applied once and in this order.

    Mentions, hashtags, links and e-mail addresses are only looked for in texts with a sign of any.
    """
    text = _col(c)
    marked = text.contains("@") | text.contains("#") | text.contains(":/") | text.contains("www")
    out = strip_emails(strip_urls(unwrap_hashtags(strip_mentions(text))))
    out = lowercase_text(F.when(marked, out).otherwise(text))
    return trim_text(keep_alphabet_words(out, alphabet))


def sanitize_text(c: Column | str) -> Column:
    """One-line export form: LF, TAB and CR become spaces, '"' is deleted,
    and white space is stripped from both ends. Inner spaces stay."""
    out = F.translate(_col(c), "\n\t\r", "   ")
    out = F.regexp_replace(out, '"', "")
    return F.regexp_replace(out, f"^[{EDGE_WHITESPACE}]+|[{EDGE_WHITESPACE}]+$", "")
