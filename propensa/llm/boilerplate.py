"""Line-level deduplication: remove lines repeated on too large a fraction of a host's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm.frames import (
    annotate_docs,
    broadcast_if_small,
    quoted_col,
    row_key,
    materialize,
    clean_text_col,
    remove_at_positions,
    workspace,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def url_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def remove_boilerplate(
    docs: DataFrame,
    max_ratio: float = 0.02,
    min_pages: int = 2,
    count_col: str | None = None,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line that appears on more than ``max_ratio`` of its host's pages.

    The line must also appear on at least ``min_pages`` pages. The default only requires it to be
    repeated, which keeps small sites from losing all their text. Duplicates of a single row do
    not count as repetition. Lines are split on ``\\n``, trimmed, and compared by 64-bit hash within
    each host. A line is counted once per page, but all its occurrences are removed.

    All rows and columns are preserved, and only the text changes. If ``count_col`` is set, it
    receives the number of lines removed, replacing any existing column of that name.

    Blank lines are kept, null and empty texts are unchanged, and a page that is all boilerplate
    becomes empty. Null hosts are grouped as one site. Every row counts as a page, including
    duplicates and rows without an id or text. Texts are never truncated, and empty input produces
    empty output.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError(f"max_ratio must lie between 0 and 1, not {max_ratio}.")
    text = clean_text_col(text_col)
    key = row_key(id_col, quoted_col(host_col), text)
    # Wrap the host in a struct to make the join null-safe.
    host = F.struct(quoted_col(host_col).alias("name"))
    pages = docs.select(
        key.alias("key"), host.alias("host"), _line_hashes(text).alias("lines")
    )

    with workspace(docs.sparkSession) as materialize_temp:
        host_totals = materialize_temp(
            pages.groupBy("host").agg(F.count("*").alias("host_pages"))
        )
        boilerplate = materialize_temp(
            _count_pages_per_line(pages)
            .where(F.when(F.col("is_shared"), F.col("pages")).otherwise(1) >= min_pages)
            .join(host_totals, "host")
            .where(F.col("pages") / F.col("host_pages") > max_ratio)
            .select("host", "line")
        )
        host_bytes = F.coalesce(
            F.octet_length(F.col("host.name").cast("string")), F.lit(0)
        )
        removals = materialize(
            pages.select(
                "key", "host", F.posexplode_outer("lines").alias("position", "line")
            )
            .join(
                broadcast_if_small(boilerplate, 2 * host_bytes),
                ["host", "line"],
                "left_semi",
            )
            .groupBy("key")
            .agg(F.collect_set("position").alias("positions"))
        )

    def build_columns(annotation: Column) -> dict[str, Column]:
        cleaned_text = F.array_join(
            remove_at_positions(F.split(text, "\n"), annotation["positions"]), "\n"
        )
        columns = {
            text_col: F.when(annotation.isNull(), quoted_col(text_col)).otherwise(
                cleaned_text
            )
        }
        if count_col:
            n_removed = F.coalesce(F.array_size(annotation["positions"]), F.lit(0))
            columns[count_col] = n_removed.cast("long")
        return columns

    return annotate_docs(
        docs, key, broadcast_if_small(removals, 4 * F.size("positions")), build_columns
    )


def _line_hashes(text: Column) -> Column:
    """Return the hash of each trimmed line, with null for blank lines."""
    lines = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE_CHARS))
    )
    return F.transform(lines, lambda line: F.when(line != "", F.xxhash64(line)))


def _count_pages_per_line(pages: DataFrame) -> DataFrame:
    """Count pages per host and line. Partial aggregation limits a hot key to one row per task."""
    line = F.explode(F.array_distinct(F.array_compact("lines")))
    return (
        pages.select("host", F.xxhash64("key").alias("page"), line.alias("line"))
        .groupBy("host", "line")
        .agg(
            F.count("*").alias("pages"),
            (F.min("page") != F.max("page")).alias("is_shared"),
        )
    )
