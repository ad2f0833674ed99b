"""Drop boilerplate lines: those that stand on too large a share of a site's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quality_rules import BLANKS
from .shared import small_side


def drop_boilerplate(docs: DataFrame, site: str = "source", max_share: float = 0.1, min_pages: int = 3) -> DataFrame:
    """``docs`` without the lines that over ``max_share`` of their site's pages hold; adds n_lines, n_dropped.

    Lines are compared without blanks at their ends; a page counts once for each line, and
    pages with the same lines count as one, so a text that many pages copy stays.  A line on fewer than
    ``min_pages`` pages is never boilerplate, so single pages stay whole.  Lines without a word stay.

    A site has at most (mean lines a page) / ``max_share`` such lines, which bounds what is looked up for a page.
    Pages without a site form one site.  Null texts stay null and count as one page.  Columns named n_lines or
    n_dropped are replaced.
    """
    docs = docs.withColumn("_site", F.coalesce(F.col(site).cast("string"), F.lit("")))
    keys = F.transform(F.split("text", "\n"), lambda x: F.xxhash64(F.btrim(x, F.lit(BLANKS))))
    blank = F.xxhash64(F.lit(""))
    texts = docs.select("_site", keys.alias("lines")).distinct()
    pages = texts.groupBy("_site").agg(F.count("*").alias("pages"))
    lines = texts.select("_site", F.explode(F.array_distinct("lines")).alias("line")).where(F.col("line") != blank)
    common = lines.groupBy("_site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    boilerplate = (common.join(small_side(pages), "_site").where(F.col("n") > F.col("pages") * max_share)
                   .groupBy("_site").agg(F.collect_list("line").alias("_common")))
    found = docs.join(small_side(boilerplate), "_site", "left")
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_common", F.xxhash64(F.btrim(x, F.lit(BLANKS)))))
    found = found.withColumn("_kept", F.when(F.col("_common").isNull(), F.split("text", "\n")).otherwise(kept))
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    return found.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(n_lines),
        "n_dropped": F.when(F.col("text").isNull(), 0).otherwise(n_lines - F.size("_kept")),
        "text": F.array_join("_kept", "\n")}).drop("_site", "_common", "_kept")
