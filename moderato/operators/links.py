"""Video and channel links on stored listing pages.

Links are pulled out of the HTML with native regular-expression functions,
so each page is handled inside one task with no shuffle; pairing works by
position within the page's arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An opening anchor tag; quoted attribute values may contain '>'.
ANCHOR_TAG_PATTERN = r"""<a\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
# The id attribute that marks the title anchor of a listing entry.
TITLE_ANCHOR_ID = 'id="video-title"'
# Default site prefix of channel links and of relative video links.
SITE = "https://www.example.com"
CHANNEL_PREFIX = SITE + "/channel/"


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def video_links(html: Column | str, anchor_id: str = TITLE_ANCHOR_ID) -> Column:
    """Hrefs of anchors with the attribute ``anchor_id``, in document order.

    Anchors without an href are skipped.
    """
    h = F.col(html) if isinstance(html, str) else html
    tags = F.regexp_extract_all(h, F.lit(ANCHOR_TAG_PATTERN), 0)
    marked = F.filter(tags, lambda t: t.rlike(r"\s" + _quote_regex(anchor_id)) & t.rlike(r'\shref="'))
    return F.transform(marked, lambda t: F.regexp_extract(t, r'\shref="([^"]*)"', 1))


def channel_links(html: Column | str, prefix: str = CHANNEL_PREFIX) -> Column:
    """Href values starting with ``prefix``, in document order."""
    h = F.col(html) if isinstance(html, str) else html
    return F.regexp_extract_all(h, F.lit(r'\shref="(' + _quote_regex(prefix) + r'[^"]*)"'), 1)


def page_links(pages: DataFrame, anchor_id: str = TITLE_ANCHOR_ID,
               channel_prefix: str = CHANNEL_PREFIX) -> DataFrame:
    """Per page with HTML: its video and channel link arrays."""
    return pages.where(F.col("html").isNotNull()).select(
        "page_id",
        video_links("html", anchor_id).alias("videos"),
        channel_links("html", channel_prefix).alias("channels"),
    )


def first_links_per_page(pages: DataFrame, n: int = 10,
                         anchor_id: str = TITLE_ANCHOR_ID) -> DataFrame:
    """The first ``n`` video links of each page, with zero-based positions."""
    links = pages.where(F.col("html").isNotNull()).select(
        "page_id", F.slice(video_links("html", anchor_id), 1, n).alias("videos"))
    return links.select("page_id", F.posexplode("videos").alias("pos", "href")).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "href")


def pair_page_links(pages: DataFrame, limit: int | None = None,
                    anchor_id: str = TITLE_ANCHOR_ID,
                    channel_prefix: str = CHANNEL_PREFIX) -> DataFrame:
    """Pair the i-th video link with the i-th channel link of each page.

    Pairing stops at the shorter list; nothing is padded. ``limit`` keeps only
    the first entries of each list before pairing.
    """
    links = page_links(pages, anchor_id, channel_prefix)
    if limit is not None:
        links = links.select("page_id", F.slice("videos", 1, limit).alias("videos"),
                             F.slice("channels", 1, limit).alias("channels"))
    n = F.least(F.size("videos"), F.size("channels"))
    pairs = links.select(
        "page_id",
        F.arrays_zip(F.slice("videos", 1, n).alias("video_href"),
                     F.slice("channels", 1, n).alias("channel_href")).alias("pairs"),
    )
    return pairs.select("page_id", F.posexplode("pairs").alias("pos", "pair")).select(
        "page_id", F.col("pos").cast("int").alias("pos"),
        F.col("pair.video_href").alias("video_href"),
        F.col("pair.channel_href").alias("channel_href"),
    )


def absolute_link(href: Column | str, site: str = SITE) -> Column:
    """Prefix a site-relative link (starting with '/') with the site address."""
    h = F.col(href) if isinstance(href, str) else href
    return F.when(h.startswith("/"), F.concat(F.lit(site), h)).otherwise(h)


def source_pairs(pages: DataFrame, limit: int = 10, site: str = SITE,
                 anchor_id: str = TITLE_ANCHOR_ID,
                 channel_prefix: str = CHANNEL_PREFIX) -> DataFrame:
    """Source-list rows from listing pages: the first ``limit`` pairs of each page."""
    pairs = pair_page_links(pages, limit, anchor_id, channel_prefix)
    return pairs.select(
        "page_id", "pos",
        F.col("channel_href").alias("user_href"),
        absolute_link("video_href", site).alias("share_url"),
    )
