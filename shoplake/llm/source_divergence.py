"""How the word use of sources differs: between any two sources of a language, and by the words a source favours.

Each language keeps the terms that enough of its documents use. A source then gives every term a share of its words,
in whole parts per billion, and two shares p and q differ by (p - q)² / (p + q), rounded down. All numbers are whole.

The sum over all terms for a pair of sources is found on run-length columns. Terms with equal counts in every source
are one row with a length, so the many rare terms shrink to few rows before anything else happens. Rows are sorted to
bring equal counts together, and each source's column becomes runs of one count. For a pair, the boundaries of both
columns cut the rows into stretches where both shares stand still, and the difference is multiplied by the number of
terms in the stretch. Long vocabularies are handled in chunks, and languages of many sources in blocks of sources,
whose sums are added up.

Defined results: a NULL text, language or source counts as ''. A source without terms still takes part. A language without
kept terms has differences of 0 and no terms. Repeated rows count as documents of their own. Columns other than
``text``, ``lang`` and ``source`` are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.columns import broadcast_within
from shoplake.session import checkpoint_root

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")  # ASCII letters and all characters beyond ASCII
GAP = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
PIECE = 1 << 22
TERMS_HELD = 1_000_000
ROWS_AT_ONCE, SOURCES_AT_ONCE = 50_000, 256
BROADCAST_BYTES = 32 << 20


def pieces(text: bytes) -> Iterator[bytes]:
    """``text`` in pieces of a few megabytes that don't cut a term."""
    at = 0
    while at < len(text):
        gap = GAP.search(text, at + PIECE) if len(text) - at > PIECE else None
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents, added up within each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict = defaultdict(Counter)
        users: dict = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in uses.items():
                terms = list(counts)
                yield pa.record_batch([pa.array([lang] * len(terms)), pa.array([source] * len(terms)),
                                       pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64()),
                                       pa.array(map(users[lang, source].__getitem__, terms), pa.int64())],
                                      names=["lang", "source", "term", "n", "docs"])
            uses.clear()
            users.clear()

        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary())
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                seen: set = set()
                for piece in pieces(text.as_py().lower()):  # bytes.lower changes A-Z only
                    terms = TERM.findall(piece)
                    uses[lang, source].update(terms)
                    seen.update(terms)
                users[lang, source].update(seen)
            if sum(map(len, uses.values())) > TERMS_HELD:
                yield from flush()
        yield from flush()

    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return docs.select(*texts).mapInArrow(run, "lang string, source string, term string, n long, docs long")


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, n, counts): terms in at least ``min_docs`` documents of a language, with their count per source."""
    return (term_counts(docs).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
                                         F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
            .where(F.col("docs") >= min_docs).drop("docs"))


def share(count: str, total: str, terms: str) -> Column:
    """1 + a term's parts per billion of ``total``, each of ``terms`` terms having two occurrences more."""
    return F.expr("1 + (cast({} + 2 as decimal(20, 0)) * 1000000000) div cast({} + 2 * {} as decimal(20, 0))".format(
        *(f"`{c}`" for c in (count, total, terms))))


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Like ``share``, by long division in steps of a thousand, so that nothing overflows."""
    left, result, whole = counts + 2, np.zeros(len(counts), np.int64), total + 2 * terms
    for _ in range(3):
        digits, left = np.divmod(left * 1000, whole)
        result = result * 1000 + digits
    return result + 1


def run_length_column(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row at which each run starts, count of each run)."""
    starts = np.flatnonzero(np.concatenate(([True], counts[1:] != counts[:-1])))
    return starts, counts[starts]


def difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], before: np.ndarray) -> int:
    """Sum of differences of two run-length columns of shares; ``before`` counts the terms before each row."""
    starts = np.union1d(a[0], b[0])
    p, q = (share[np.searchsorted(at, starts, side="right") - 1] for at, share in (a, b))
    return int(((p - q) ** 2 // (p + q) * np.diff(before[np.append(starts, len(before) - 1)])).sum())


def pair_differences(rows: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences over ``rows``, of each source marked ``own`` from those after it, in both directions."""
    names = sources["source"].to_pylist()
    columns = []
    if len(rows):
        counts = rows["counts"].combine_chunks()
        cells = counts.flatten()
        row = np.repeat(np.arange(len(rows)), pc.list_value_length(counts).to_numpy())
        source = pc.index_in(cells.field("source"), sources["source"].combine_chunks()).to_numpy()
        by_source = np.argsort(source, kind="stable")
        cuts = np.searchsorted(source[by_source], np.arange(len(names) + 1))
        count = cells.field("n").to_numpy()

        def column(i: int) -> np.ndarray:
            dense, at = np.zeros(len(rows), np.int64), by_source[cuts[i]:cuts[i + 1]]
            dense[row[at]] = count[at]
            return dense

        widest = np.argsort(np.diff(cuts), kind="stable")[-16:]
        order = np.lexsort([column(i) for i in widest])
        before = np.concatenate(([0], np.cumsum(rows["length"].to_numpy()[order])))
        for i, (total, terms) in enumerate(zip(sources["total"].to_pylist(), sources["terms"].to_pylist())):
            starts, runs = run_length_column(column(i)[order])
            columns.append((starts, shares(runs, total, terms)))
    found: list = []
    for i, own in enumerate(sources["own"].to_pylist()):
        for j in range(len(names)) if own else ():
            if names[i] < names[j]:
                value = difference(columns[i], columns[j], before) if columns else 0
                found += [(names[i], names[j], value), (names[j], names[i], value)]
    a, b, values = zip(*found) if found else ((), (), ())
    lang = pa.array([sources["lang"][0].as_py()] * len(a) if found else [], pa.string())
    return pa.table({"lang": lang, "source": pa.array(a, pa.string()), "item": pa.array(b, pa.string()), "value": pa.array(values, pa.int64())})


def divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): each source's differences from others, and the terms it favours most."""
    checkpoint_root(docs.sparkSession)
    terms = kept_terms(docs, min_docs).checkpoint()
    cells = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    groups = (docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
              .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0).checkpoint())

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    favoured = (cells.join(broadcast_within(groups, BROADCAST_BYTES, "lang", "source"), ["lang", "source"])
                .withColumn("p", share("n", "total", "terms")).withColumn("q", share("lang_n", "lang_total", "terms"))
                .where("n > 0 and p > q")
                .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                        F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms))

    rows = terms.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("length")).checkpoint()
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    n_chunks, n_blocks = rows.count() // ROWS_AT_ONCE + 1, most // SOURCES_AT_ONCE + 1
    chunks, blocks = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (n_chunks, n_blocks))
    cut = (rows.withColumn("chunk", F.pmod(F.xxhash64("counts"), F.lit(n_chunks)).cast("int")).withColumn("block", blocks))
    told = (groups.select("lang", "source", "total", "terms").withColumn("chunk", chunks).withColumn("block", blocks)
            .withColumn("own", F.pmod(F.xxhash64("source"), F.lit(n_blocks)) == F.col("block")))
    keys = ["lang", "chunk", "block"]
    pairs = (cut.groupBy(*keys).cogroup(told.groupBy(*keys))
             .applyInArrow(pair_differences, "lang string, source string, item string, value long")
             .groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value"))
             .withColumn("rank", F.row_number().over(best)))
    return pairs.unionByName(favoured)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in word use between the sources of each language, over all documents."""
    return divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
