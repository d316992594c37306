"""Benchmark decontamination: find passages of test items in training documents and cut them out.

The word n-grams of all test items form a hash table that is broadcast once its size is measured (beyond the
bound the same join runs as a shuffle join). One scan of the texts makes the windows of every length that the items
need; each is hashed and looked up, a hit is verified word by word, and the hits of a document are merged into the
word positions they cover. Everything is a DataFrame expression; a document's words never leave its row.

Defined results: NULL or word-less texts have no words and no hits; an item shorter than a window is matched as
a whole; items without words match nothing; an item without an id marks words but is not listed. Repeated rows
each get the same answer. Only ``doc_id`` and ``text`` are read; other columns pass through
``remove_contamination`` untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.columns import ascii_lower, broadcast_within, row_key
from shoplake.session import checkpoint_root

# Words are runs of ASCII digits and letters and of non-ASCII characters; all else separates them.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13
BROADCAST_MAX_BYTES = 128 * 1024 * 1024


def words(text: Column) -> Column:
    """The lower-case words of ``text`` in order; an empty list for NULL."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), f"{SEPARATOR}+"), "")


def test_ngrams(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(gram, gram_length, item_id): each distinct word window of each item; short items are one window."""
    split = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = split.select("item_id", "words", length.alias("gram_length"),
                          F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"))
    return starts.select(F.slice("words", F.col("start"), F.col("gram_length")).alias("gram"), "gram_length",
                         "item_id").distinct()


def find_hits(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """(doc_id, row_key, start, gram) for each place where the hash of a test n-gram occurs."""
    lengths = sorted(r[0] for r in grams.select("gram_length").distinct().collect()) or [WINDOW]  # at most ``window`` values
    table = broadcast_within(grams.select(F.xxhash64("gram").alias("gram_hash")).distinct(), BROADCAST_MAX_BYTES)
    split = docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), words(F.col("text")).alias("words"))
    # No filter on the number of words before the windows are made: it would split every text a second time.
    starts = F.when(F.size("words") >= lengths[0], F.sequence(F.lit(1), F.size("words") - (lengths[0] - 1)))
    placed = split.select("doc_id", "row_key", "words", F.explode(starts).alias("start"))
    length = F.lit(lengths[0])
    if len(lengths) > 1:
        placed = (placed.withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
                  .where(F.col("start") + F.col("length") - 1 <= F.size("words")))
        length = F.col("length")
    gram = F.slice("words", F.col("start"), length)
    return (placed.select("doc_id", "row_key", "start", gram.alias("gram"), F.xxhash64(gram).alias("gram_hash"))
            .join(table, "gram_hash").select("doc_id", "row_key", "start", "gram"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document with hits: (doc_id, row_key, hit_words sorted positions from 1, item_ids sorted)."""
    checkpoint_root(docs.sparkSession)
    grams = test_ngrams(items, window)
    # Few rows from the one costly scan, read twice below. Joining on the words themselves verifies each hit.
    hits = find_hits(docs, grams).distinct().checkpoint()
    owners = broadcast_within(grams.select("gram", F.col("item_id").cast("string").alias("item_id")), BROADCAST_MAX_BYTES, "gram")
    covered = (hits.join(owners, "gram", "left_semi")
               .select("doc_id", "row_key", F.explode(F.expr("sequence(start, start + size(gram) - 1)")).alias("at"))
               .groupBy("doc_id", "row_key").agg(F.sort_array(F.collect_set("at")).alias("hit_words")))
    listed = (hits.select("doc_id", "row_key", "gram").distinct().join(owners, "gram")
              .groupBy(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"))
              .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return (covered.join(listed, (F.col("row_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
            .select("doc_id", "row_key", "hit_words", "item_ids"))


def judge(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated when test passages cover at least a twentieth of its words."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def _with_hits(docs: DataFrame, hits: DataFrame) -> DataFrame:
    hits = hits.select(F.col("doc_id").alias("_hit_id"), F.col("row_key").alias("_hit_key"),
                       F.col("hit_words").alias("_hit_words"), F.col("item_ids").alias("_item_ids"))
    same = (F.col("_row_key") == F.col("_hit_key")) & F.col("doc_id").eqNullSafe(F.col("_hit_id"))
    return docs.join(hits, same, "left")


def report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, the words inside test passages, the items they come from, and the verdict."""
    counted = docs.select("doc_id", row_key("doc_id", "text").alias("_row_key"),
                          F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.when(F.col("_hit_words").isNull(), 0).otherwise(F.size("_hit_words")).cast("long")
    item_ids = F.coalesce("_item_ids", F.array().cast("array<string>"))
    return (_with_hits(counted, contamination(docs, items, window))
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(item_ids).cast("long").alias("n_items"),
                    item_ids.alias("item_ids"), judge(n_hit, F.col("n_words")).alias("contaminated")))


def remove_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without contaminated documents; in the others the words of test passages are cut out.

    A cut word goes with the separators before it, so the rest of the text stays as it was. ``n_chars``, if there,
    follows the text.
    """
    columns = docs.columns
    joined = _with_hits(docs.withColumn("_row_key", row_key("doc_id", "text")), contamination(docs, items, window))
    pieces = F.regexp_extract_all("text", F.lit(f"{SEPARATOR}*{CASED_WORD}"), F.lit(0))
    tail = F.regexp_extract("text", f"{SEPARATOR}*\\z", 0)
    left = F.filter(pieces, lambda piece, i: ~F.array_contains("_hit_words", i + 1))
    hit = F.col("_hit_words").isNotNull()
    kept = joined.where(~F.when(hit, judge(F.size("_hit_words"), F.size(pieces))).otherwise(False))
    cut = kept.withColumn("text", F.when(hit, F.concat(F.array_join(left, ""), tail)).otherwise(F.col("text")))
    if "n_chars" in columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(hit, size).otherwise(F.col("n_chars")))
    return cut.select(*columns)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of benchmark passages in the documents; the item list is given as a digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = report(docs, items)
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
