"""Column expressions: text cleaning, link and time parsing, class flags."""

from moderato.functions.labels import class_flag, clean_flag, hate_flag, offensive_flag
from moderato.functions.text import (
    ALPHABET,
    cleaned_text,
    collapse_spaces,
    keep_alphabet,
    lowercase_text,
    sanitize_text,
    strip_emails,
    strip_mentions,
    strip_urls,
    trim_text,
    unwrap_hashtags,
    vietnamese_alphabet,
)
from moderato.functions.times import (
    day_part,
    month_part,
    parse_comment_time,
    parse_feed_time,
    run_time_literal,
    year_part,
)

__all__ = [
    "ALPHABET", "class_flag", "clean_flag", "cleaned_text", "collapse_spaces", "day_part",
    "hate_flag", "keep_alphabet", "lowercase_text", "month_part", "offensive_flag",
    "parse_comment_time", "parse_feed_time", "run_time_literal", "sanitize_text",
    "strip_emails", "strip_mentions", "strip_urls", "trim_text", "unwrap_hashtags",
    "vietnamese_alphabet", "year_part",
]
