"""Helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a small key table (some 50 bytes each) that a join may broadcast.
BROADCAST_ROWS = 200_000


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def text_digest(name: str = "text") -> Column:
    """SHA-256 of a text in UTF-8; NULL counts as empty."""
    return F.unhex(F.sha2(text_or_empty(name).cast("binary"), 256))


def sent_if_small(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast when its rows (counted here unless given) stay within ``limit``."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= limit else df


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` doesn't have."""
    taken = {name.lower() for name in df.columns}
    while stem in taken:
        stem += "_"
    return stem


def keep_chosen(docs: DataFrame, digest: Column, chosen: DataFrame) -> DataFrame:
    """``docs`` without the rows that lost to another row of their group.

    ``chosen`` has a row for each text that isn't alone in its group: its
    ``digest``; whether the text ``stays``; and of the row that stays, ``keep_id``
    (its ``doc_id``) and ``copies`` (rows with that text and ``doc_id``, of which
    any one stays). Texts that aren't in ``chosen`` stay.
    """
    key, choice = free_name(docs, "digest"), free_name(docs, "choice")
    columns = [F.col(f"`{name}`") for name in docs.columns]
    small = chosen.select(F.col("digest").alias(key), F.struct("stays", "keep_id", "copies").alias(choice))
    marked = docs.withColumn(key, digest).join(sent_if_small(small), key, "left")
    stays = F.col(choice).isNull() | (F.col(f"{choice}.stays") & F.col("doc_id").eqNullSafe(F.col(f"{choice}.keep_id")))
    repeated = F.coalesce(F.col(f"{choice}.copies"), F.lit(1)) > 1
    kept = marked.where(stays & ~repeated).select(*columns)
    if chosen.where("stays and copies > 1").isEmpty():
        return kept
    return kept.unionByName(marked.where(stays & repeated).dropDuplicates([key]).select(*columns))
