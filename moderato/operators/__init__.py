"""DataFrame to DataFrame transforms: cleaning, threads, keys, counts, ordering, links."""

from moderato.operators.chains import order_page_chains, page_chain_status, page_nodes
from moderato.operators.cleaning import (
    canonical_columns,
    clean_text,
    drop_empty_text,
    sanitize_comments,
    with_label_flags,
)
from moderato.operators.keys import (
    accepted_rows,
    enforce_primary_key,
    known_videos,
    latest_comment_time,
    new_videos,
    newer_than_stored,
    prune_empty_videos,
    rejected_rows,
    requested_ids,
    stamp_run_time,
    upsert_videos,
)
from moderato.operators.links import (
    first_links_per_page,
    pair_page_links,
    source_pairs,
)
from moderato.operators.ordering import (
    comments_for_video,
    comments_newest_first,
    most_commented_video,
    number_rows,
    with_row_index,
)
from moderato.operators.threads import (
    distinct_comments,
    drop_incomplete_threads,
    extract_comment_rows,
    flatten_threads,
    to_comment_rows,
)
