"""Quality rules from line frequencies across documents: drop host boilerplate and the documents it hollows out.

One scan turns every text into a short profile: its counts, and for each line a hash, a word count and a signature
of the text around it. A line is suspect on a host when it occurs in more than a given share of the host's documents
(and in more than ``min_docs``); lines of several words hardly recur by chance, so for them a small share will do.

Copies of one document, exact or edited, count once: documents that hold a line are told apart by what else they hold,
as the smallest hash of the five-word windows in their other lines. The line itself has no say in it, so pages that
hold little else still count one by one. Some edits change that hash, so a large family of edited copies can make its
own lines suspect. A suspect line is therefore removed only on one more ground: enough of its documents consist mostly
of other text; or most of its different texts differ around the line too, where edited copies mostly agree; or it is
beyond ``max_share`` even with every copy counted in the host's size. Documents left with too few words once
boilerplate is gone are rejected.

Everything is a DataFrame expression. Counts are combined in each task before they are shuffled, so a line that
a third of all documents share costs one row per task.

Defined results: NULL and empty texts have no words and fail the base rules; a NULL host is a host of its own;
repeated rows get the same answer. ``source`` and ``text`` are read, other columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.columns import SPACES, row_key
from shoplake.session import checkpoint_root


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a document's words or of a host's documents."""

    max_share: float = 0.1
    max_long_share: float = 0.01
    long_line_words: int = 8
    min_docs: int = 10
    min_other_text: float = 0.25
    min_different: float = 0.5
    min_words: int = 10
    min_words_left: float = 0.3
    max_repeat_percent: int = 20


RULES = LineRules()
WINDOW = 5
SYMBOLS = "[#*$%&|<>]"


def normalized_line(line: Column) -> Column:
    """Lines that differ only in case, digits or spacing are the same line."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), SPACES, " "))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def _smallest_by_line(lines: Column, windows: Column) -> Column:
    """(at, low, owner, next): the smallest window hash in any line, its line, and the smallest in all other lines.

    Lines too short for a window count by their own hash.
    """
    def step(seen: Column, line: Column) -> Column:
        inside = F.slice(windows, seen["at"] + 1, F.greatest(line["words"] - (WINDOW - 1), F.lit(0)))
        low = F.coalesce(F.array_min(inside), line["line"])
        same = seen["owner"].eqNullSafe(line["line"])
        first = seen["low"].isNull() | (low < seen["low"])
        return F.struct(
            (seen["at"] + line["words"]).alias("at"), F.least(seen["low"], low).alias("low"),
            F.when(first, line["line"]).otherwise(seen["owner"]).alias("owner"),
            F.when(same, seen["next"]).when(first, seen["low"]).otherwise(F.least(seen["next"], low)).alias("next"))

    none = F.lit(None).cast("long")
    return F.aggregate(lines, F.struct(F.lit(0).alias("at"), none.alias("low"), none.alias("owner"), none.alias("next")), step)


def profiles(docs: DataFrame) -> DataFrame:
    """One narrow row per document; see the module's description. Each text is split once."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.col("source").alias("host"), row_key("doc_id", "source", "text").alias("row_key"),
                        text.alias("text"), _words(text).alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = split.select(
        "doc_id", "host", "row_key", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), F.xxhash64("text").alias("text_hash"),
        F.transform("lines", normalized_line).alias("lines"))
    starts = F.when(F.size("hashes") >= WINDOW, F.sequence(F.lit(0), F.size("hashes") - WINDOW)).otherwise(F.array())
    window = hashed.withColumn("windows", F.transform(
        starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))).drop("hashes")
    # Only texts with a repeated window pay for the sort that finds where the repeats are.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    by_hash = window.withColumn("sorted", F.when(repeats, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = by_hash.withColumn("sorted", F.filter("sorted", lambda x, k: (
        F.get("sorted", k - 1)["h"].eqNullSafe(x["h"]) | F.get("sorted", k + 1)["h"].eqNullSafe(x["h"]))))
    at = twice.withColumn("at", F.sort_array(F.transform("sorted", lambda x: x["i"]))).drop("sorted")
    # A repeated window adds its words up to the start of the next repeated one.
    gains = F.transform("at", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("at", k + 1) - p, F.lit(WINDOW))))
    lines = F.transform("lines", lambda x: F.struct(  # one blank between words
        F.xxhash64(x).alias("line"), (F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit(""))) + 1).alias("words")))
    marked = at.withColumn("lines", lines).withColumn("smallest", _smallest_by_line(F.col("lines"), F.col("windows")))
    return marked.select(
        "doc_id", "host", "row_key", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(F.aggregate(gains, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.coalesce("smallest.low", "text_hash").alias("signature"),
        F.transform("lines", lambda x: F.struct(
            x["line"].alias("line"), x["words"].alias("words"),
            F.when(F.col("smallest.owner") == x["line"], F.col("smallest.next")).otherwise(F.col("smallest.low"))
            .alias("around"))).alias("lines"))


def suspects(profiled: DataFrame, rules: LineRules = RULES) -> DataFrame:
    """(_host, _line, n_docs, sure): lines above the limits of their host; ``sure`` if copies can't be the reason."""
    seen = profiled.select("host", F.inline("lines")).distinct()
    lines = seen.groupBy("host", "line", "words").agg(F.count(F.lit(1)).alias("n_docs"))
    hosts = (profiled.groupBy("host", "signature").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(F.col("host").alias("_host")).agg(F.count(F.lit(1)).alias("n_host"), F.sum("n").alias("n_rows")))
    share = F.when(F.col("words") >= rules.long_line_words, rules.max_long_share).otherwise(rules.max_share)
    return (lines.where(F.col("n_docs") > rules.min_docs)
            .join(hosts, F.col("host").eqNullSafe(F.col("_host")))
            .where(F.col("n_docs") > F.col("n_host") * share)
            .select("_host", F.col("line").alias("_line"), "n_docs",
                    (F.col("n_docs") > F.col("n_rows") * rules.max_share).alias("sure")))


def removable_lines(profiled: DataFrame, rules: LineRules = RULES) -> DataFrame:
    """(row_key, line, words): each occurrence of boilerplate in a document, repeated rows once."""
    lines = profiled.dropDuplicates(["row_key"]).select("row_key", "host", "text_hash", "n_words", F.inline("lines"))
    found = (lines.join(suspects(profiled, rules), (F.col("line") == F.col("_line")) & F.col("host").eqNullSafe(F.col("_host")))
             .drop("_line", "_host").checkpoint())
    # Documents that are mostly other text vouch for their suspect lines.
    mixed = (found.groupBy("row_key", "host", "text_hash", "n_words")
             .agg(F.sum("words").alias("suspect"), F.collect_set(F.struct("line", "around", "n_docs", "sure")).alias("lines"))
             .select("host", "text_hash", (F.col("suspect") * 2 <= F.col("n_words")).alias("mixed"), F.inline("lines")))
    line = ["host", "line", "n_docs", "sure"]
    judged = (mixed.groupBy(*line, "around", "text_hash").agg(F.max("mixed").alias("mixed"))
              .groupBy(*line, "around").agg(F.max("mixed").alias("mixed"), F.count(F.lit(1)).alias("n_texts"))
              .groupBy(*line).agg(F.count_if("mixed").alias("n_mixed"), F.sum("n_texts").alias("n_texts")))
    sure = judged.where(F.col("sure") | (F.col("n_mixed") >= F.col("n_docs") * rules.min_other_text)
                        | (F.col("n_docs") >= F.col("n_texts") * rules.min_different)
                        ).select(F.col("host").alias("_host"), F.col("line").alias("_line"))
    return (found.join(sure, (F.col("line") == F.col("_line")) & F.col("host").eqNullSafe(F.col("_host")))
            .select("row_key", "line", "words"))


def verdicts(docs: DataFrame, rules: LineRules = RULES) -> DataFrame:
    """Per document: its counts, ``removed_lines`` (line hashes), ``n_words_left``, ``base_failed`` and ``kept``."""
    checkpoint_root(docs.sparkSession)
    profiled = profiles(docs).checkpoint()
    lost = (removable_lines(profiled, rules).groupBy(F.col("row_key").alias("_key"))
            .agg(F.sum("words").alias("lost"), F.collect_set("line").alias("removed_lines")))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    failed = (F.col("n_words") < rules.min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * rules.max_repeat_percent)
    depleted = left < F.col("n_words") * rules.min_words_left
    return (profiled.join(lost, F.col("row_key") == F.col("_key"), "left")
            .select("doc_id", "row_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    left.alias("n_words_left"), F.coalesce("removed_lines", F.array()).alias("removed_lines"),
                    failed.alias("base_failed"), (~failed & ~depleted).alias("kept")))


def filter_documents(docs: DataFrame, rules: LineRules = RULES) -> DataFrame:
    """``docs`` that the rules keep, without their boilerplate lines; ``n_chars``, if there, follows the text."""
    found = (verdicts(docs, rules).where("kept").select(F.col("row_key").alias("_key"), "removed_lines")
             .dropDuplicates(["_key"]).withColumnRenamed("removed_lines", "_removed"))
    joined = docs.withColumn("_row_key", row_key("doc_id", "source", "text")).join(
        found, F.col("_row_key") == F.col("_key"))
    kept_lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_removed", F.xxhash64(normalized_line(x))))
    cut = joined.withColumn("text", F.when(F.size("_removed") > 0, F.array_join(kept_lines, "\n")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line-frequency rules for every document."""
    return verdicts(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("row_key", "removed_lines")
