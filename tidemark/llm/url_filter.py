"""Allowing or blocking URLs: rules first, a character language model for the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.workspace import stored
from tidemark.sources.raw import read_table

# (verdict, host and path prefix): holds for the host and all its subdomains.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Characters before the one to predict that the model looks at.
CONTEXT = 4

# How many observations a shorter context is worth against a longer one.
SMOOTHING = 2.0

# Of ten labelled URLs, one is kept from training to calibrate the threshold.
HELD_OUT = 10

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_rule(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id and url with host, path and the longest rule that fits, with its verdict.

    The host follows the first '://', up to '/', '?', '#' or the end, with
    A-Z lower-cased; the path goes on up to '?', '#' or the end. Both are empty
    for NULL and for a URL without '://'.
    """
    rest = F.expr("substring(url, locate('://', url) + 3)")
    has_host = F.coalesce(F.col("url").contains("://"), F.lit(False))
    parts = pages.select(
        "page_id", "url",
        F.when(has_host, F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)).otherwise("").alias("host"),
        F.when(has_host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)).otherwise("").alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, pattern in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = pattern.partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return parts.withColumns({"rule": rule, "ruled": verdict})


def _grams(urls: DataFrame) -> DataFrame:
    """Every character of every URL with the CONTEXT characters before it, as `gram`."""
    padded = F.concat(F.lit("\n" * CONTEXT), "url")
    return (urls.where("url <> ''").withColumn("padded", padded)
            .withColumn("at", F.explode(F.expr("sequence(1, length(url))")))
            .withColumn("gram", F.expr(f"substring(padded, at, {CONTEXT + 1})")).drop("padded", "at"))


def character_scores(urls: DataFrame) -> DataFrame:
    """gram and score: how much more probable its last character is in allowed URLs.

    `urls` has url and ruled; those with a verdict train one model each for
    allowed and blocked URLs, and every gram of any URL gets a score. The
    score is the difference of the two log-probabilities. A model mixes what
    followed the whole context with what followed each shorter one, down to
    single characters: the rarer a context, the more the shorter ones count.
    """
    sides = ("allow", "block")
    grams = stored(_grams(urls).groupBy("gram").agg(
        *[F.count(F.when(F.col("ruled") == side, 1)).alias(side) for side in sides]))
    chars = grams.agg(F.countDistinct(F.expr("right(gram, 1)"))).first()[0] or 1
    scored = grams.select("gram", *[F.lit(1.0 / chars).alias(f"p_{side}") for side in sides])
    for order in range(CONTEXT + 1):
        seen = (grams.groupBy(F.expr(f"right(gram, {order + 1})").alias("tail"))
                .agg(*[F.sum(side).alias(f"n_{side}") for side in sides]))
        before = (grams.groupBy(F.expr(f"substring(gram, {CONTEXT - order + 1}, {order})").alias("before"))
                  .agg(*[F.sum(side).alias(f"of_{side}") for side in sides]))
        if not order:
            before = F.broadcast(before)  # one row: the number of all characters
        scored = (scored.join(seen, F.expr(f"right(gram, {order + 1}) = tail"))
                  .join(before, F.expr(f"substring(gram, {CONTEXT - order + 1}, {order}) = before"))
                  .select("gram", *[((F.col(f"n_{side}") + SMOOTHING * F.col(f"p_{side}"))
                                     / (F.col(f"of_{side}") + SMOOTHING)).alias(f"p_{side}") for side in sides]))
    return scored.select("gram", (F.log("p_allow") - F.log("p_block")).alias("score"))


def best_threshold(scored: DataFrame) -> float:
    """The score that separates `ruled` URLs best: fewest errors, both verdicts weighing the same.

    It lies halfway between the two neighbouring scores that it separates.
    """
    steps = (scored.where("ruled IS NOT NULL").groupBy(F.round("score", 2).alias("score"))
             .agg(*[F.count(F.when(F.col("ruled") == side, 1)).alias(side) for side in ("allow", "block")]))
    # One row per hundredth of a score: a fixed number, whatever the number of URLs.
    up_to, every = Window.orderBy("score"), Window.partitionBy()
    right = (F.coalesce(1 - F.sum("allow").over(up_to) / F.sum("allow").over(every), F.lit(0))
             + F.coalesce(F.sum("block").over(up_to) / F.sum("block").over(every), F.lit(0)))
    halfway = (F.col("score") + F.coalesce(F.lead("score").over(up_to), "score")) / 2
    best = steps.select(halfway.alias("score"), right.alias("right")).orderBy(F.desc("right"), F.abs("score"), "score").first()
    return best["score"] if best else 0.0


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Whether to crawl each URL: page_id, host, path, rule, verdict and score.

    The longest rule that fits decides. A URL without one is allowed if its
    characters are more like those of allowed than of blocked URLs: the mean
    difference of their log-probabilities has to exceed a threshold, which is
    calibrated on labelled URLs that the models have not seen. NULL and empty
    URLs have a score of 0. Repeated URLs count once in training. Without any
    labelled URL, all scores and the threshold are 0 and nothing more is
    allowed. An empty table gives an empty result.
    """
    ruled = with_rule(pages, rules)
    held = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    urls = ruled.select("url", "ruled").where("url IS NOT NULL").distinct()
    scores = character_scores(urls.withColumn("ruled", F.when(~held, F.col("ruled"))))
    scored = stored(_grams(urls).join(scores, "gram").groupBy("url", "ruled").agg(F.avg("score").alias("score")))
    threshold = best_threshold(scored.where(held))
    score = F.coalesce("score", F.lit(0.0))
    verdict = F.coalesce("ruled", F.when(score > threshold, "allow").otherwise("block"))
    return (ruled.join(scored.select("url", "score"), "url", "left")
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), score.alias("score")))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_table(spark, source_dir, "pages"))
