"""Book sources and layouts."""

from quotelab.sources.book import (
    BOOK_SCHEMA,
    REQUIRED_COLUMNS,
    MissingColumnsError,
    check_columns,
    conform_book,
    read_book,
    read_by_stock,
    read_solo_book,
    read_table,
    tag_stock,
    write_by_stock,
)
from quotelab.sources.paths import output_root, table_path

__all__ = [
    "BOOK_SCHEMA",
    "REQUIRED_COLUMNS",
    "MissingColumnsError",
    "check_columns",
    "conform_book",
    "output_root",
    "read_book",
    "read_by_stock",
    "read_solo_book",
    "read_table",
    "table_path",
    "tag_stock",
    "write_by_stock",
]
