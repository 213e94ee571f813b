"""Symbol codes linked from listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# href values of <a> tags, single- or double-quoted; group 1 is the quoted value.
LINK_PATTERN = r"""<[aA]\s(?:[^>]*?\s)?[hH][rR][eE][fF]\s*=\s*("[^"]*"|'[^']*')"""


def extract_symbols(pages: DataFrame, marker: str = "/symbol/") -> DataFrame:
    """Distinct codes linked through ``marker``, ranked by first appearance.

    A link counts when it contains the marker (case-sensitive); the code is
    the text after the first marker and before any second one, upper-cased.
    Seen order is page id, then position in the page.  The ranking window
    runs over the distinct codes only.
    """
    links = pages.select(
        "page_id", F.posexplode(F.regexp_extract_all("html", F.lit(LINK_PATTERN), 1)).alias("pos", "q")
    ).select("page_id", "pos", F.expr("substring(q, 2, length(q) - 2)").alias("href"))
    coded = links.where(F.col("href").contains(marker)).select(
        "page_id", "pos",
        F.upper(F.split(F.col("href"), marker, -1).getItem(1)).alias("symbol"),
    )
    first = coded.groupBy("symbol").agg(
        F.min(F.struct("page_id", "pos")).alias("_first"),
        F.countDistinct("page_id").alias("pages"),
    )
    rank = F.row_number().over(Window.orderBy("_first.page_id", "_first.pos"))
    return first.select(
        "symbol", rank.cast("bigint").alias("rank"),
        F.col("_first.page_id").alias("first_page_id"), "pages",
    )
