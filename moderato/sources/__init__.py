"""Readers and writers: tables, JSON Lines, pages, CSV, JDBC and the lake."""
from moderato.sources.csv_files import (
    export_csv_snapshot,
    read_comment_csv,
    read_labeled_csv,
    write_csv,
)
from moderato.sources.jdbc import append_jdbc_table, read_jdbc_table
from moderato.sources.lake import (
    append_daily_partitions,
    read_dated_partitions,
    read_lake,
    write_daily_partitions,
)
from moderato.sources.pages import read_comment_pages
from moderato.sources.source_list import append_source_list, read_source_list
from moderato.sources.tables import read_table, table_path
