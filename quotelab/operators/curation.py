"""From the delivered feed to the table that later analyses start from.

The feed delivers some snapshots more than once. Rows with one sequence number
are copies of one snapshot, equal in every column, and count once here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelab.operators.quotes import clean_quotes, rejected_quotes


def curated_snapshots(book: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each usable snapshot once, with the `trade_date` of its bucket.

    A bucket missing from `sessions` has no date, and its snapshots stay. A
    column `trade_date` of the book is replaced. The rows lie in tasks by day and
    sequence number: a busy day is spread over tasks, copies meet in one task,
    and a write by day makes few files. This is the only shuffle of the book.
    """
    columns = [c for c in book.columns if c != "trade_date"]
    after_key = columns.index("time_id") + 1
    dated = clean_quotes(book).select(columns).join(sessions.select("time_id", "trade_date"), "time_id", "left")
    dated = dated.repartitionByRange("trade_date", "seq").dropDuplicates(["trade_date", "seq"])
    return dated.select(*columns[:after_key], "trade_date", *columns[after_key:])


def quarantined_snapshots(book: DataFrame) -> DataFrame:
    """Each unusable snapshot once, with the first reason why it is."""
    return rejected_quotes(book).dropDuplicates(["seq"])
