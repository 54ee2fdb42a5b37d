"""Source links from stored listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moderato.operators import links
from moderato.session import scratch_path
from moderato.sources.source_list import append_source_list
from moderato.sources.tables import read_table

LINKS_PER_PAGE = 10


def collect_links(pages: DataFrame, source_list_path: str,
                  limit: int = LINKS_PER_PAGE) -> DataFrame:
    """Pair the first ``limit`` video and channel links of each page and append them.

    The pairs are appended to the JSON Lines source list at
    ``source_list_path``; reruns append them again. Returns the pairs.
    """
    pairs = links.source_pairs(pages, limit)
    append_source_list(pairs, source_list_path)
    return pairs


def pair_page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The i-th video link paired with the i-th channel link on each listing page."""
    return links.pair_page_links(read_table(spark, tables_dir, "listing_pages"))


def first_links_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten video links of each listing page."""
    return links.first_links_per_page(read_table(spark, tables_dir, "listing_pages"),
                                      LINKS_PER_PAGE)


def collect_source_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link pairs of the listing pages, appended to a new source list."""
    return collect_links(read_table(spark, tables_dir, "listing_pages"),
                         scratch_path(spark, "source-list"))


# Reference SQL (DuckDB) over the input tables, for tests of the jobs above.

_LINKS_SQL = (
    "SELECT page_id, list_transform(list_filter(regexp_extract_all(html, "
    "'<a\\s(?:[^>\"'']|\"[^\"]*\"|''[^'']*'')*>', 0), lambda t: contains(t, 'id=\"video-title\"')), "
    "lambda t: regexp_extract(t, '\\shref=\"([^\"]*)\"', 1)) AS v, "
    "regexp_extract_all(html, '\\shref=\"(https://www\\.example\\.com/channel/[^\"]*)\"', 1) AS c "
    "FROM listing_pages WHERE html IS NOT NULL")
PAIR_PAGE_LINKS_SQL = (
    "SELECT page_id, CAST(i - 1 AS INTEGER) AS pos, v[i] AS video_href, c[i] AS channel_href "
    f"FROM (SELECT *, unnest(range(1, least(len(v), len(c)) + 1)) AS i FROM ({_LINKS_SQL}))")
FIRST_LINKS_PER_PAGE_SQL = (
    "SELECT page_id, CAST(i - 1 AS INTEGER) AS pos, v[i] AS href "
    f"FROM (SELECT *, unnest(range(1, least(len(v), 10) + 1)) AS i FROM ({_LINKS_SQL}))")
COLLECT_SOURCE_LINKS_SQL = (
    "SELECT page_id, CAST(i - 1 AS INTEGER) AS pos, c[i] AS user_href, "
    "CASE WHEN starts_with(v[i], '/') THEN 'https://www.example.com' || v[i] ELSE v[i] END "
    "AS share_url FROM (SELECT *, unnest(range(1, least(len(v), len(c), 10) + 1)) AS i "
    f"FROM ({_LINKS_SQL}))")
