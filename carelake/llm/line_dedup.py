"""Removing lines that a site repeats on many of its pages.

Navigation, notices and footers are on a large part of a site's pages; content
is not. So a line is judged by its frequency within its site: the number of
pages that contain it, divided by the site's number of pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.components import compact_checkpoint
from carelake.session import shared_dir

_UNSEEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
_BREAK = r"(?i)</?(?:p|div|li|ul|ol|br|hr|h[1-6]|tr|td|th|table|nav|header|footer|article|section|main|aside|title|body)\b[^>]*>"


def html_lines(html: Column) -> Column:
    """The visible text of a page, one block element per line."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, _UNSEEN, ""), _BREAK, "\n"), "<[^>]*>", "")
    for entity, character in (("nbsp", " "), ("lt", "<"), ("gt", ">"), ("quot", '"'), ("#39", "'"), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{entity};"), F.lit(character))
    return F.trim(F.regexp_replace(text, r"\s*\n\s*", "\n"), F.lit("\n "))


def host(url: Column) -> Column:
    """The lower-case host name of a URL."""
    return F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def drop_boilerplate_lines(
    pages: DataFrame,
    site: str,
    text: str = "text",
    ratio: float = 0.05,
    least_pages: int = 5,
    most_dropped: float = 1.0,
    group: str | None = None,
) -> DataFrame:
    """Drop lines found on over ``ratio`` and at least ``least_pages`` of a site's pages.

    Lines are compared without outer spaces; blank ones stay. Pages with the same
    text count once, so that copies do not look like boilerplate; with ``group``,
    so do pages with the same value in that column, such as near copies. A page that
    would lose over ``most_dropped`` of its characters is left as it is. Adds
    lines_dropped, replacing such a column; null texts stay null, and null sites
    are a site.

    A site can have at most (lines per page / ratio) such lines. Only these are
    gathered by site, so the lists are short, however large the site.
    """
    lines = F.split(F.col(text), "\n")
    keys = F.transform(lines, lambda line: F.xxhash64(F.trim(line)))
    blank = F.xxhash64(F.lit(""))
    distinct = (
        pages.where(F.col(text).isNotNull())
        .select(
            F.col(site).alias("_site"),
            F.xxhash64(F.col(group or text)).alias("_page"),
            F.explode(F.array_append(F.array_except(keys, F.array(blank)), F.lit(None).cast("long"))).alias("_line"),
        )
        .distinct()
    )
    # The null line stands for the page itself and so counts the site's pages.
    counts = distinct.groupBy("_site", "_line").agg(F.count("*").alias("_pages"))
    shared_dir(pages.sparkSession)
    repeated = compact_checkpoint(counts.where(F.col("_line").isNull() | (F.col("_pages") >= least_pages)))
    totals = repeated.where(F.col("_line").isNull()).select(F.col("_site").alias("_of"), F.col("_pages").alias("_total"))
    common = (
        repeated.where(F.col("_line").isNotNull())
        .join(totals, F.col("_site").eqNullSafe(F.col("_of")))
        .where(F.col("_pages") > F.col("_total") * ratio)
        .groupBy("_site")
        .agg(F.collect_list("_line").alias("_common"))
    )
    joined = pages.drop("lines_dropped").join(common, F.col(site).eqNullSafe(F.col("_site")), "left")
    found = F.array_intersect(keys, F.coalesce(F.col("_common"), F.array().cast("array<bigint>")))
    kept = F.filter(lines, lambda line: ~F.array_contains("_found", F.xxhash64(F.trim(line))))
    joined = joined.withColumn("_found", found).withColumn("_kept", F.when(F.size("_found") > 0, kept))
    shorter = F.array_join("_kept", "\n")
    drops = F.col("_kept").isNotNull() & (F.length(shorter) >= F.length(F.col(text)) * (1 - most_dropped))
    return (
        joined.withColumn("lines_dropped", F.when(drops, F.size(lines) - F.size("_kept")).otherwise(0))
        .withColumn(text, F.when(drops, shorter).otherwise(F.col(text)))
        .drop("_site", "_common", "_found", "_kept")
    )
