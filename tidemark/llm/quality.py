"""Quality rules whose limits follow from the texts of each language and source."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.workspace import stored
from tidemark.sources.raw import read_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
MARKS = string.punctuation.encode()
CAPITALS = string.ascii_uppercase.encode()
WINDOW = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals")

# Traits of a text, and how far above its group's usual range each may lie at
# least: where nearly all texts agree, a small difference is no fault.
TRAITS = {
    "n_symbols / word_chars": 0.05,
    "n_marks / word_chars": 0.08,
    "n_capitals / word_chars": 0.15,
    "n_dup_lines / n_words": 0.05,
    "n_repeat_words / n_words": 0.35,
    "word_chars / n_words": 3.0,
}

# Values of a trait in one class of a sketch differ by less than this factor. 0 has a class of its own.
CLASS_WIDTH = 1.01
NO_VALUE = -1_000_000

# Texts of a language and source that count as much as the rest of the language.
EVEN_TEXTS = 20


def measure_text(text: str | None) -> tuple[int, ...]:
    """The MEASURES of a whole text; all 0 for NULL. Words end at ASCII white space."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        inside = bytearray(len(words))
        for i, window in enumerate(windows):
            if seen[window] > 1:
                inside[i:i + WINDOW] = b"\1" * WINDOW
        repeated = sum(inside)
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated,
            len(raw) - len(raw.translate(None, MARKS)), len(raw) - len(raw.translate(None, CAPITALS)))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the MEASURES of every text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found = zip(*(measure_text(text.as_py()) for text in batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "lang", "source")), *(pa.array(c, pa.int64()) for c in found)],
                ["doc_id", "lang", "source", *MEASURES])

    return docs.select(F.col("doc_id").cast("bigint"), "lang", "source", "text").mapInArrow(
        measure, "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in MEASURES))


def _usual_limits(sketches: DataFrame, group: list[str]) -> DataFrame:
    """group, trait, texts and limit, the upper end of the usual range.

    That is the upper quartile plus three times the distance of the quartiles.
    """
    by_value = Window.partitionBy(*group, "trait").orderBy("class")
    seen = F.sum("n").over(by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    texts = F.sum("n").over(Window.partitionBy(*group, "trait"))
    ranked = sketches.select(*group, "trait", "class", seen.alias("seen"), texts.alias("texts"))

    def quartile(share: float) -> Column:
        place = F.min(F.when(F.col("seen") > share * (F.col("texts") - 1), F.col("class")))
        return F.when(place > NO_VALUE, F.pow(F.lit(CLASS_WIDTH), place + 0.5)).otherwise(0)

    low, high = quartile(0.25), quartile(0.75)
    return ranked.groupBy(*group, "trait").agg(F.max("texts").alias("texts"), (high + 3 * (high - low)).alias("limit"))


def adaptive_limits(texts: DataFrame) -> DataFrame:
    """Per lang and source, the largest usual value of every trait.

    A sketch of a trait counts its values in classes of a fixed relative width.
    Sketches merge by addition, so those of a language's sources also give its
    own quartiles, and the same texts always give the same limits. A group's
    limits lie between its own and the language's: with n texts, its own have
    the weight n and the language's have EVEN_TEXTS, so one more text never
    changes them much.
    """
    values = F.array(*[F.expr(rule) for rule in TRAITS])
    value_class = F.when(F.col("value") > 0, F.floor(F.log("value") / F.log(F.lit(CLASS_WIDTH)))).otherwise(NO_VALUE)
    sketches = stored(texts.select("lang", "source", F.posexplode(values).alias("trait", "value"))
                      .groupBy("lang", "source", "trait", value_class.alias("class")).agg(F.count("*").alias("n")))
    merged = sketches.groupBy("lang", "trait", "class").agg(F.sum("n").alias("n"))
    langs = _usual_limits(merged, ["lang"]).select(
        F.col("lang").alias("of_lang"), F.col("trait").alias("of_trait"), F.col("limit").alias("of_all"))
    own = F.col("texts") / (F.col("texts") + EVEN_TEXTS)
    slack = F.array(*[F.lit(slack) for slack in TRAITS.values()])[F.col("trait")]
    limit = own * F.col("limit") + (1 - own) * F.col("of_all") + slack
    return (_usual_limits(sketches, ["lang", "source"]).join(langs, F.expr("lang <=> of_lang AND trait = of_trait"))
            .groupBy("lang", "source").agg(F.sort_array(F.collect_list(F.struct("trait", limit.alias("limit"))))
                                           .alias("limits")).withColumn("limits", F.col("limits.limit")))


def judged(docs: DataFrame, min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """Which documents are good enough, with the measures that decide it.

    Reads doc_id, text, lang and source; other columns are ignored. base_failed
    marks texts of fewer than `min_words` words or with more than
    `max_repeated` percent of them in repeated windows of three words. Among
    the others, kept tells whether every trait lies within the usual range of
    texts of the same lang and source; NULL is a lang or source like any
    other. A NULL or empty text fails. Repeated rows are judged alike. An
    empty table gives an empty result.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    texts = stored(measured(docs).withColumn("base_failed", failed))
    limits = stored(adaptive_limits(texts.where("NOT base_failed"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits")
    usual = F.lit(True)
    for i, trait in enumerate(TRAITS):
        usual &= F.expr(trait) <= F.col("limits")[i]
    kept = F.when(F.col("base_failed"), False).otherwise(usual)
    return (texts.join(limits, F.expr("lang <=> of_lang AND source <=> of_source"), "left")
            .select("doc_id", *MEASURES, "base_failed", kept.alias("kept")))


def keep_good(docs: DataFrame) -> DataFrame:
    """`docs` without the documents that judged() rejects, each by its own text, whatever its doc_id."""
    content = F.xxhash64("lang", "source", "text")
    verdicts = judged(docs.select(content.alias("doc_id"), "text", "lang", "source"))
    rejected = stored(verdicts.where("NOT kept").select(F.col("doc_id").alias("rejected")).distinct())
    rows = docs.select(F.struct(*docs.columns).alias("row"), content.alias("content"))
    return rows.join(rejected, F.col("content") == F.col("rejected"), "left_anti").select("row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every document."""
    return judged(read_table(spark, source_dir, "documents"))
