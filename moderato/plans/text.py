"""Jobs that clean and tokenize comment text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.functions import text as fn
from moderato.model import features
from moderato.operators import cleaning
from moderato.schemas import COMMENT_KEY
from moderato.sources.tables import read_table


def _distinct_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_feed").select("text").where(
        F.col("text").isNotNull()).distinct()


def _text_result(spark: SparkSession, tables_dir: str, expr) -> DataFrame:
    return _distinct_texts(spark, tables_dir).select("text", expr(F.col("text")).alias("result"))


def strip_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct feed text with its @mentions deleted."""
    return _text_result(spark, tables_dir, fn.strip_mentions)


def unwrap_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct feed text with hashtag signs removed and tag words kept."""
    return _text_result(spark, tables_dir, fn.unwrap_hashtags)


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct feed text with links deleted."""
    return _text_result(spark, tables_dir, fn.strip_urls)


def strip_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct feed text with e-mail addresses deleted."""
    return _text_result(spark, tables_dir, fn.strip_emails)


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct feed text in Unicode lower case."""
    return _text_result(spark, tables_dir, fn.lowercase_text)


def keep_alphabet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct feed text, lower-cased, with non-alphabet characters as spaces."""
    return _text_result(spark, tables_dir, lambda c: fn.keep_alphabet(fn.lowercase_text(c)))


def collapse_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct feed text with runs of spaces reduced to one."""
    return _text_result(spark, tables_dir, fn.collapse_spaces)


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct feed text without leading and trailing spaces."""
    return _text_result(spark, tables_dir, fn.trim_text)


def drop_empty_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose text is present and not empty."""
    return cleaning.drop_empty_text(read_table(spark, tables_dir, "comment_feed"))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with cleaned text; rows left empty are dropped."""
    return cleaning.clean_text(read_table(spark, tables_dir, "comment_feed"))


def sanitize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored comment keys with their text made safe for one-line export."""
    store = read_table(spark, tables_dir, "comment_store")
    return store.select(*COMMENT_KEY, fn.sanitize_text("text").alias("text"))


def canonical_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labeled corpus with ``free_text`` renamed to ``text``."""
    corpus = read_table(spark, tables_dir, "labeled_corpus")
    return cleaning.canonical_columns(corpus).select("text", "label_id", "split")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored comments whose text survives cleaning, with their word tokens."""
    store = cleaning.clean_text(read_table(spark, tables_dir, "comment_store"))
    return features.tokenize(store, "text", "tokens").select(*COMMENT_KEY, "tokens")


def hashed_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored comment and hash bucket: the number of its tokens in the bucket."""
    tokens = tokenize(spark, tables_dir)
    tf = features.hashed_term_frequency(tokens, "tokens", "tf")
    rows = features.explode_vector(tf, "tf", COMMENT_KEY, "bucket", "tf_value")
    return rows.select(*COMMENT_KEY, F.col("bucket").cast("int").alias("bucket"),
                       F.col("tf_value").alias("tf"))


# Reference SQL (DuckDB) over the input tables, for tests of the jobs above. DuckDB's
# regular expressions are RE2: '\w' is ASCII as in Spark, but '.' must be spelled
# out as "not a Java line terminator" for the link rule.

_URL_SQL = (r"(?:(?:https?|ftp|file):/{2,3})+[-\w+&@#/%=~|$?!:,.]*"
            r"|(?:www[^\n\r\x{85}\x{2028}\x{2029}])+[-\w+&@#/%=~|$?!:,.]*")
_EDGE_SQL = r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def mentions_sql(c: str) -> str:
    return rf"regexp_replace({c}, '@\w{{1,15}}', '', 'g')"


def hashtags_sql(c: str) -> str:
    return rf"regexp_replace({c}, '#(\w+)', '\1', 'g')"


def urls_sql(c: str) -> str:
    return f"regexp_replace({c}, '{_URL_SQL}', '', 'g')"


def emails_sql(c: str) -> str:
    return rf"regexp_replace({c}, '[\w.-]+@[\w.-]+\.[a-zA-Z]+', '', 'g')"


def alphabet_sql(c: str) -> str:
    return f"regexp_replace({c}, '[^{fn.ALPHABET}]', ' ', 'g')"


def spaces_sql(c: str) -> str:
    return f"regexp_replace({c}, ' +', ' ', 'g')"


def trim_sql(c: str) -> str:
    return f"trim({c}, ' ')"


def cleaned_sql(c: str) -> str:
    """The cleaning chain as a DuckDB expression."""
    return trim_sql(spaces_sql(alphabet_sql(
        f"lower({emails_sql(urls_sql(hashtags_sql(mentions_sql(c))))})")))


def sanitized_sql(c: str) -> str:
    """The export sanitizing as a DuckDB expression."""
    inner = f"replace(translate({c}, chr(10) || chr(9) || chr(13), '   '), '\"', '')"
    return f"regexp_replace({inner}, '^[{_EDGE_SQL}]+|[{_EDGE_SQL}]+$', '', 'g')"


def _distinct_text_sql(expr: str) -> str:
    return (f"SELECT text, {expr} AS result FROM "
            "(SELECT DISTINCT text FROM comment_feed WHERE text IS NOT NULL)")


STRIP_MENTIONS_SQL = _distinct_text_sql(mentions_sql("text"))
UNWRAP_HASHTAGS_SQL = _distinct_text_sql(hashtags_sql("text"))
STRIP_URLS_SQL = _distinct_text_sql(urls_sql("text"))
STRIP_EMAILS_SQL = _distinct_text_sql(emails_sql("text"))
LOWERCASE_TEXT_SQL = _distinct_text_sql("lower(text)")
KEEP_ALPHABET_SQL = _distinct_text_sql(alphabet_sql("lower(text)"))
COLLAPSE_SPACES_SQL = _distinct_text_sql(spaces_sql("text"))
TRIM_TEXT_SQL = _distinct_text_sql(trim_sql("text"))
DROP_EMPTY_TEXT_SQL = "SELECT * FROM comment_feed WHERE text <> ''"
CLEAN_TEXT_SQL = (
    "SELECT video_id, update_at, author_id, t AS text, label FROM "
    f"(SELECT *, {cleaned_sql('text')} AS t FROM comment_feed) WHERE t <> ''")
SANITIZE_TEXT_SQL = (f"SELECT video_id, update_at, author_id, {sanitized_sql('text')} AS text "
                     "FROM comment_store")
CANONICAL_COLUMNS_SQL = "SELECT free_text AS text, label_id, split FROM labeled_corpus"
TOKENIZE_SQL = (
    "SELECT video_id, update_at, author_id, string_split(t, ' ') AS tokens FROM "
    f"(SELECT *, {cleaned_sql('text')} AS t FROM comment_store) WHERE t <> ''")
