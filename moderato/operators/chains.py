"""Fetch order of landed comment pages.

A video's pages form a chain: the first page has no request token and each
page names the token of the next one. Positions are found by pointer
doubling: round k knows the positions of the chain's first 2^k pages and the
page 2^k steps after every page, so a chain of length L needs log2(L) rounds
of joins, all keyed by (video, token). No video's pages are ever gathered in
one task, however many pages it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.session import checkpoint_root


def page_nodes(pages: DataFrame) -> DataFrame:
    """Distinct pages (video_id, page_token) with their next token.

    Copies of one page count once; where they disagree the smallest non-null
    next token is used.
    """
    return pages.groupBy("video_id", "page_token").agg(
        F.min("nextPageToken").alias("next_token"))


def _renamed(df: DataFrame, **names: str) -> DataFrame:
    """Select every column under a new name, giving the frame fresh column identities.

    Checkpointed frames derived from the same pages keep shared column
    identities; renaming keeps the self-joins below unambiguous.
    """
    return df.select(*[F.col(old).alias(new) for new, old in names.items()])


def _one_step(nodes: DataFrame) -> DataFrame:
    """Edges (j_video, src, dst) from each page to the landed page its next token names."""
    src = _renamed(nodes.where(F.col("next_token").isNotNull()),
                   j_video="video_id", src="page_token", hop="next_token")
    dst = _renamed(nodes.where(F.col("page_token").isNotNull()),
                   d_video="video_id", dst="page_token")
    return src.join(dst, (F.col("j_video") == F.col("d_video")) & (F.col("hop") == F.col("dst"))
                    ).select("j_video", "src", "dst")


def order_page_chains(pages: DataFrame) -> DataFrame:
    """Each distinct page with its position in fetch order, or null if unreachable.

    The first page (null token) has position 0; a page named by the next
    token of the page at position k has position k + 1; a page reached more
    than once keeps its first position.
    """
    checkpoint_root(pages.sparkSession)
    nodes = page_nodes(pages).checkpoint(eager=True)
    jump = _one_step(nodes).checkpoint(eager=True)
    known = _renamed(nodes.where(F.col("page_token").isNull()),
                     video_id="video_id", page_token="page_token").withColumn(
        "position", F.lit(0))
    step = 1
    while True:
        k = _renamed(known, k_video="video_id", k_token="page_token", k_pos="position")
        j = _renamed(jump, j_video="j_video", src="src", dst="dst")
        reached = k.join(j, (F.col("k_video") == F.col("j_video"))
                         & F.col("k_token").eqNullSafe(F.col("src"))).select(
            F.col("j_video").alias("video_id"), F.col("dst").alias("page_token"),
            (F.col("k_pos") + F.lit(step)).alias("position"))
        seen = _renamed(known, video_id="video_id", page_token="page_token")
        # One join away from two checkpointed frames: cached, not checkpointed.
        fresh = reached.join(seen, ["video_id", "page_token"], "left_anti").persist()
        if fresh.isEmpty():
            fresh.unpersist()
            break
        known = _renamed(known, video_id="video_id", page_token="page_token",
                         position="position").unionByName(fresh).groupBy(
            "video_id", "page_token").agg(F.min("position").alias("position")).checkpoint(eager=True)
        fresh.unpersist()
        a = _renamed(jump, a_video="j_video", src="src", mid="dst")
        b = _renamed(jump, b_video="j_video", mid2="src", dst="dst")
        jump = a.join(b, (F.col("a_video") == F.col("b_video")) & (F.col("mid") == F.col("mid2"))
                      ).select(F.col("a_video").alias("j_video"), "src", "dst").checkpoint(eager=True)
        step *= 2
    n = _renamed(nodes, video_id="video_id", page_token="page_token", next_token="next_token")
    k = _renamed(known, k_video="video_id", k_token="page_token", position="position")
    positioned = n.join(k, (F.col("video_id") == F.col("k_video"))
                        & F.col("page_token").eqNullSafe(F.col("k_token")), "left")
    return positioned.select("video_id", "page_token", "next_token",
                             F.col("position").cast("int").alias("position"))


def page_chain_status(chains: DataFrame) -> DataFrame:
    """Per video: pages landed, pages chained, completeness and the missing token.

    ``chains`` is the output of ``order_page_chains``. A video is complete when
    it has a first page and its last chained page has no next token; otherwise
    ``missing_token`` is that page's next token (null without a first page).
    """
    per_video = chains.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count("position").alias("chained"),
        F.max(F.when(F.col("page_token").isNull(), F.lit(True))).alias("__has_first"),
        F.max_by("next_token", "position").alias("__last_next"),
    )
    has_first = F.coalesce(F.col("__has_first"), F.lit(False))
    complete = has_first & F.col("__last_next").isNull()
    return per_video.select(
        "video_id",
        F.col("landed").cast("bigint").alias("landed"),
        F.col("chained").cast("bigint").alias("chained"),
        complete.alias("complete"),
        F.when(has_first & ~complete, F.col("__last_next")).alias("missing_token"),
    )
