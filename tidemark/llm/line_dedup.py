"""Boilerplate lines: lines that many pages of the same site repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.workspace import stored
from tidemark.sources.raw import read_table


# Samples of a page's lines by which near copies are found.
SAMPLES = 7


def page_weights(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """source, page (MD5 of the text) and weight of every distinct text.

    `templates` has per source the digests of lines that are set aside first.
    Pages that share most of their other text share one weight of about 1. Each of
    SAMPLES hash functions picks a line of the page, long lines more often:
    two pages get the same pick with the share of text that they have in
    common as probability. The weight is 1 divided by the median number of
    pages with the same pick.
    """
    chance = "(pmod(xxhash64(line, i), 4503599627370496L) + 0.5D) / 4503599627370496D"
    picks = (f"transform(sequence(1, {SAMPLES}), i -> array_min(transform(lines, "
             f"line -> struct(-ln({chance}) / length(line) AS turn, xxhash64(line) AS pick))).pick)")
    own = ("filter(array_distinct(split(text, '\n')), line -> trim(line) <> '' "
           "AND NOT array_contains(coalesce(template, array()), md5(line)))")
    pages = stored(docs.join(templates, "source", "left")
                   .select("source", F.md5("text").alias("page"), F.expr(own).alias("lines"))
        .select("source", "page", F.expr(picks).alias("picks")).distinct())
    picked = pages.select("source", "page", F.posexplode("picks").alias("i", "pick"))
    shared = stored(picked.groupBy("source", "i", "pick").agg(F.count("*").alias("n")).where("n > 1"))
    return (picked.join(shared, ["source", "i", "pick"], "left").groupBy("source", "page")
            .agg(F.sort_array(F.collect_list(F.coalesce("n", F.lit(1)))).alias("n"))
            .select("source", "page", (1 / F.col("n")[SAMPLES // 2]).alias("weight")))


def boilerplate_lines(docs: DataFrame, max_ratio: float = 0.05, min_pages: int = 5) -> DataFrame:
    """Per site, digests of the lines on more than `max_ratio` of its pages.

    A site is a value of `source`. Pages that are equal or share most of their
    text count once, in a line's pages as in the site's total: copies of a
    page say nothing about which of its lines are boilerplate. A line also has
    to be on at least `min_pages` pages, since on a small site any line has a
    high ratio.

    Returns source and lines (array of MD5 digests). A site has at most as
    many as its pages have lines on average, divided by `max_ratio`.

    Lines on more than half of a site's pages are its template. They are set
    aside before pages are compared, or else the pages of a site that is mostly
    template would all look alike.
    """
    docs = docs.where("source IS NOT NULL AND text IS NOT NULL").select("source", "text")
    lines = (docs.select("source", F.md5("text").alias("page"), F.explode(F.split("text", "\n")).alias("line"))
             .where("trim(line) <> ''").select("source", "page", F.md5("line").alias("line")))

    counts = stored(lines.distinct().groupBy("source", "line").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= min_pages))
    sizes = docs.groupBy("source").agg(F.count_distinct(F.md5("text")).alias("pages"))
    templates = stored(counts.join(sizes, "source").where("2 * n > pages")
                       .groupBy("source").agg(F.collect_list("line").alias("template")))
    weights = stored(page_weights(docs, templates))
    totals = stored(weights.groupBy("source").agg(F.sum("weight").alias("total")))

    # No line has more weight than pages, so only those on enough pages are weighed.
    often = stored(counts.join(totals, "source").where(F.col("n") > max_ratio * F.col("total"))
                   .select("source", "line", "total"))
    return (lines.join(often, ["source", "line"]).distinct().join(weights, ["source", "page"])
            .groupBy("source", "line", "total").agg(F.sum("weight").alias("n"))
            .where((F.col("n") >= min_pages) & (F.col("n") > max_ratio * F.col("total")))
            .groupBy("source").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate_lines(docs: DataFrame, max_ratio: float = 0.05, min_pages: int = 5) -> DataFrame:
    """`docs` with the boilerplate lines of its site cut from every text.

    All columns but `text` stay as they are, and so does every row: a text of
    nothing but boilerplate becomes empty. Blank lines are kept. NULL texts
    stay NULL; rows without a source have no site to compare with and keep
    their text.
    """
    repeated = stored(boilerplate_lines(docs, max_ratio, min_pages)).select(
        F.col("source").alias("site"), "lines")
    rest = F.expr("array_join(filter(split(row.text, '\n'), "
                  "line -> NOT array_contains(lines, md5(line))), '\n')")
    cleaned = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(rest)
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return (rows.join(repeated, F.col("row.source") == F.col("site"), "left")
            .select(F.col("row").withField("text", cleaned).alias("row")).select("row.*"))


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats."""
    return drop_boilerplate_lines(read_table(spark, source_dir, "documents"))
