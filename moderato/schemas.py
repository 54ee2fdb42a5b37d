"""Schemas, class codes and column names shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Class codes of the moderation labels.
CLEAN, OFFENSIVE, HATE = 0, 1, 2
CLASS_NAMES = {CLEAN: "clean", OFFENSIVE: "offensive", HATE: "hate"}

# Primary key of the comment table.
COMMENT_KEY = ["video_id", "update_at", "author_id"]
COMMENT_COLUMNS = ["video_id", "update_at", "author_id", "text", "label"]

# The keyed comment table.
COMMENT_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("update_at", T.TimestampType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

# Run time of the load that added a comment; comments from before the first load lack it.
LOAD_TIME = "loaded_at"

# The video registry.
VIDEO_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("last_update", T.TimestampType()),
])

# Raw comment rows as they arrive on the stream; time stays text.
STREAM_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("update_at", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

# The day-partitioned lake: the comment table plus three partition strings.
LAKE_SCHEMA = T.StructType(list(COMMENT_SCHEMA.fields) + [
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("date", T.StringType()),
])

# Collected source links, one JSON object per line.
SOURCE_LIST_SCHEMA = T.StructType([
    T.StructField("user_href", T.StringType()),
    T.StructField("share_url", T.StringType()),
])

# Labeled training files: every column is text.
LABELED_SCHEMA = T.StructType([
    T.StructField("free_text", T.StringType()),
    T.StructField("label_id", T.StringType()),
])

# One top-level comment thread as the comment-thread API returns it.
THREAD_SNIPPET = T.StructType([
    T.StructField("authorDisplayName", T.StringType()),
    T.StructField("authorChannelId", T.StructType([T.StructField("value", T.StringType())])),
    T.StructField("textDisplay", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
])
THREAD_ITEM = T.StructType([
    T.StructField("snippet", T.StructType([
        T.StructField("topLevelComment", T.StructType([
            T.StructField("snippet", THREAD_SNIPPET),
        ])),
    ])),
])

# A landed comment page, tagged with the video it was requested for.
COMMENT_PAGE_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("nextPageToken", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(THREAD_ITEM)),
])

# Per-video moderation counts.
COUNTS_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("hate", T.LongType()),
    T.StructField("offensive", T.LongType()),
    T.StructField("clean", T.LongType()),
    T.StructField("total", T.LongType()),
])

# The three spellings of comment fields, mapped to the canonical stream names.
CANONICAL_NAMES = {
    "videoId": "video_id",
    "updateAt": "update_at",
    "authorId": "author_id",
    "cmt": "text",
    "free_text": "text",
    "dtime": "update_at",
    "comment": "text",
}

# Header of exported comment files, in table spelling.
TABLE_HEADER = ["videoId", "updateAt", "authorId", "cmt", "label"]
