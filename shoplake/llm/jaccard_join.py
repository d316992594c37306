"""Self-join of documents on the Jaccard similarity of their word shingles, and the classes its links form.

Exact copies collapse first: documents with equal shingle sets become one set. For the rest, two sets can only
reach the threshold if they share a shingle among the first few of each, in any order that all sets agree on
(prefix filtering). The order puts shingles that occur in many documents last, so a passage that a third of all
documents share stays out of the prefixes. Sets with identical prefixes and size form one group, and groups are
paired through the shingles they share and filtered by size.

A large family of near copies would still give all its pairs. So groups are first compared with one pivot per
shared shingle, the member whose shingles are shared most; the links found merge nearly everything that
belongs together. Only then are the remaining pairs, those between classes that are not linked yet, expanded to
members and verified. Every pair that could connect two classes is checked against the full sets, so no class
is split by a missed link.

Defined results: texts without words have an empty set and are linked with nothing; texts shorter than a shingle
count as one shingle; repeated rows fall into the class of their id. Needs a unique integer ``doc_id``; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.columns import broadcast_within
from shoplake.llm.components import connected_components
from shoplake.llm.hashing import SPACED, text_blocks, window_hashes, word_hashes
from shoplake.session import checkpoint_root


@dataclass(frozen=True)
class JoinRules:
    """Shingle length in words, similarity in percent, and how shingles are ordered.

    A shingle is common when more than ``common`` documents have it. The table of common shingles is broadcast;
    if it would pass ``max_common`` entries, the limit rises until it fits. That affects cost, never results.
    """

    shingle: int = 4
    percent: int = 85
    common: int = 8
    max_common: int = 2_000_000


CONTRACT = JoinRules()
BROADCAST_MAX_BYTES = 128 * 1024 * 1024
LOW = np.uint64(32)
COMMON_PLACES = 1 << 62  # places of common shingles start here, above those of all rare ones


def shingle_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """For each run of rows, the sorted distinct shingle hashes of each text."""
    for rows, data, offsets in text_blocks(batches):
        hashes, first = word_hashes(data, offsets, SPACED)
        windows, begin = window_hashes(hashes, first, tuple(range(shingle)))
        sets = []
        for i in range(len(rows)):
            n = first[i + 1] - first[i]
            if 0 < n < shingle:  # one shingle: the whole sequence
                short, _ = window_hashes(hashes[first[i]:first[i + 1]], np.array([0, n]), tuple(range(n)))
                sets.append(short)
            else:
                sets.append(np.unique(windows[begin[i]:begin[i + 1]]))
        yield rows, sets


def common_shingles(docs: DataFrame, rules: JoinRules) -> np.ndarray:
    """Shingles (their upper 32 bits) of more than ``rules.common`` documents, rarest first.

    Each task counts its own shingles before they are shuffled in blocks, so a shingle of all documents costs
    one entry per block of text.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            tokens, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            cuts = np.searchsorted(tokens, (np.arange(1, parts, dtype=np.uint64) << LOW) // np.uint64(parts))
            return pa.record_batch({
                "part": pa.array(np.arange(parts, dtype=np.int32)),
                "tokens": pa.array([x.tobytes() for x in np.split(tokens, cuts)], pa.binary()),
                # Counts are nearly all 1, so only the others are sent, with their places.
                "more": pa.array([np.stack((np.flatnonzero(x > 1), x[x > 1])).astype(np.uint32).tobytes()
                                  for x in np.split(n, cuts)], pa.binary())})

        for _, sets in shingle_sets(batches, rules.shingle):
            held.extend((s >> LOW).astype(np.uint32) for s in sets)
            if sum(map(len, held)) > 4_000_000:
                yield flush()
        if held:
            yield flush()

    def merge(table: pa.Table) -> pa.Table:
        tokens = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("tokens")])
        counts, at = np.ones(len(tokens), dtype=np.int64), 0
        for block, more in zip(table.column("tokens"), table.column("more")):
            where, n = np.frombuffer(more.as_buffer(), np.uint32).reshape(2, -1)
            counts[at + where] = n
            at += len(block.as_buffer()) // 4
        order = np.argsort(tokens, kind="stable")
        tokens, counts = tokens[order], counts[order]
        begin = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1]))) if len(tokens) else np.zeros(0, int)
        df = np.add.reduceat(counts, begin) if len(begin) else counts
        often = df > rules.common
        return pa.table({"token": tokens[begin][often].astype(np.int64), "df": df[often]})

    found = (docs.select("text").mapInArrow(count, "part int, tokens binary, more binary")
             .groupBy("part").applyInArrow(merge, "token long, df long")).checkpoint()
    # Steps of a tenth in frequency, from the most frequent down, as long as the table has room for all of a step.
    step = F.floor(F.log(1.1, "df"))
    room, lowest = rules.max_common, None
    for value, n in sorted(found.groupBy(step).count().collect(), reverse=True):
        room -= n
        if room < 0:
            break
        lowest = value
    rows = found.where(step >= F.lit(lowest).cast("long")).toArrow()
    token, df = rows.column("token").to_numpy().astype(np.uint32), rows.column("df").to_numpy()
    return token[np.lexsort((token, df))]


def signatures(docs: DataFrame, rules: JoinRules) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, prefix): the set's size, a 128-bit hash of it, and its first shingles.

    Prefixes are lists of places in the common order, so they can be compared without knowing it.
    """
    common = common_shingles(docs, rules)
    by_token = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[by_token], by_token.astype(np.int64)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, rank = shared.value
        for rows, sets in shingle_sets(batches, rules.shingle):
            lengths = np.array([len(s) for s in sets])
            flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            short = (flat >> LOW).astype(np.uint32)
            # Place in the common order: rare shingles by hash, then common ones from rarest to most frequent. Rare ones
            # keep 62 bits, or different shingles would share places and pair documents more the larger the corpus is.
            place = (flat >> np.uint64(2)).astype(np.int64)
            if len(tokens):
                at = np.minimum(np.searchsorted(tokens, short), len(tokens) - 1)
                is_common = tokens[at] == short
                place[is_common] = COMMON_PLACES + rank[at[is_common]]
            prefixes, start = [], 0
            for n in lengths:
                # Two sets of similarity s share at least s * n of their shingles.
                keep = n - (-(-n * rules.percent // 100)) + 1 if n else 0
                own = np.unique(place[start:start + n]) if n else place[:0]
                prefixes.append(own[:keep])
                start += n
            nonzero = lengths > 0
            begin = (np.cumsum(lengths) - lengths)[nonzero]
            a, b = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
            if len(begin):
                a[nonzero] = np.add.reduceat(flat, begin)
                b[nonzero] = np.bitwise_xor.reduceat(flat * np.uint64(0x9E3779B97F4A7C15) ^ (flat >> np.uint64(29)), begin)
            sizes = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.record_batch({
                "doc_id": rows.column(rows.schema.get_field_index("doc_id")).cast(pa.int64()),
                "n_shingles": pa.array(lengths.astype(np.int64)), "set_a": pa.array(a.view(np.int64)),
                "set_b": pa.array(b.view(np.int64)), "prefix": pa.ListArray.from_arrays(sizes, values)})

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, prefix array<long>")


def _needed(a: Column, b: Column, rules: JoinRules) -> Column:
    """Shingles that sets of sizes ``a`` and ``b`` must share to reach the threshold."""
    return F.ceil((a + b) * rules.percent / (100 + rules.percent) - 1e-9)


def _can_meet(size_a: Column, at_a: Column, size_b: Column, at_b: Column, rules: JoinRules) -> Column:
    """Whether two similar sets could have their first common shingle at these positions of their order.

    It also rules out sizes too far apart, as the sets can't share more than the smaller one has.
    """
    needed = _needed(size_a, size_b, rules)
    return (size_a - at_a >= needed) & (size_b - at_b >= needed)


def _plausible(pairs: DataFrame, signed: DataFrame, rules: JoinRules) -> DataFrame:
    """``pairs`` (a, b) without those whose prefixes already differ too much.

    Both sets are fully known up to the earlier end of the two prefixes; past it, they share at most what is left
    of the smaller one.
    """
    ids = broadcast_within(_ids(pairs), BROADCAST_MAX_BYTES)
    known = signed.join(ids, "doc_id", "left_semi").select("doc_id", "n_shingles", "prefix").dropDuplicates(["doc_id"])
    both = (pairs.join(known.toDF("a", "size_a", "from_a"), "a").join(known.toDF("b", "size_b", "from_b"), "b")
            # Prefixes are sorted, so their last place is the highest. It is looked up anew for each place compared with it.
            .withColumn("end", F.least(F.element_at("from_a", -1), F.element_at("from_b", -1))))
    rest = [F.col(f"size_{x}") - F.size(F.filter(f"from_{x}", lambda place: place <= F.col("end"))) for x in "ab"]
    most = F.size(F.array_intersect("from_a", "from_b")) + F.least(*rest)
    return both.where(most >= _needed(F.col("size_a"), F.col("size_b"), rules)).select("a", "b")


def _ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()


def verified(pairs: DataFrame, docs: DataFrame, rules: JoinRules) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets reach the threshold."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in shingle_sets(batches, rules.shingle):
            yield pa.record_batch({"id": rows.column(rows.schema.get_field_index("doc_id")).cast(pa.int64()),
                                   "shingles": pa.array([s.tobytes() for s in found], pa.binary())})

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= rules.percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    ids = broadcast_within(_ids(pairs), BROADCAST_MAX_BYTES)
    wanted = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    full = wanted.mapInArrow(sets, "id long, shingles binary").dropDuplicates(["id"])
    return (pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(check, "a long, b long"))


def _classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the component that ``links`` give them; unlinked ones are their own."""
    found = connected_components(links).withColumnRenamed("id", "_id").withColumnRenamed("component", "_component")
    return (nodes.drop("component").join(found, F.col("id") == F.col("_id"), "left")
            .withColumn("component", F.coalesce("_component", "id")).drop("_id", "_component"))


def similarity_classes(docs: DataFrame, rules: JoinRules = CONTRACT) -> DataFrame:
    """(doc_id, n_shingles, component_id): each document with the smallest id that links lead to."""
    checkpoint_root(docs.sparkSession)
    signed = signatures(docs, rules).checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    keys = signed.where("n_shingles > 0").select("doc_id", *same_set, F.xxhash64("prefix").alias("start"))
    sets = keys.groupBy(*same_set).agg(F.min("doc_id").alias("id"), F.first("start").alias("start"))
    # Sets with one size and prefix are a group, named by its smallest id.
    groups = sets.groupBy("n_shingles", "start").agg(F.min("id").alias("group"))
    grouped = sets.join(groups, ["n_shingles", "start"]).select(*same_set, "id", "group").checkpoint()
    members = grouped.where("id <> group").select("id", "group")
    followers = keys.join(grouped, same_set).where("doc_id <> group").select("doc_id").distinct()

    leaders = signed.join(broadcast_within(followers, BROADCAST_MAX_BYTES), "doc_id", "left_anti")
    tokens = leaders.select(F.col("doc_id").alias("group"), F.col("n_shingles").alias("size"),
                            F.posexplode("prefix").alias("at", "token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("token")
    # The members of one group must meet each other too, if only at their first shingle.
    crowds = members.select(F.col("group").alias("doc_id")).distinct()
    starts = leaders.join(crowds, "doc_id", "left_semi").select(
        F.element_at("prefix", 1).alias("token"), F.col("doc_id").alias("group"), F.col("n_shingles").alias("size"),
        F.lit(0).alias("at"))
    postings = tokens.join(shared, "token").unionByName(starts).checkpoint()
    # In the least edited member of a family, the family's shingles come first.
    pivots = (postings.groupBy("token").agg(F.min(F.struct("at", "group", "size")).alias("p"))
              .select("token", F.col("p.group").alias("b"), F.col("p.size").alias("_size"), F.col("p.at").alias("_at")))
    first = (postings.join(pivots, "token").where(F.col("group") != F.col("b"))
             .where(_can_meet(F.col("size"), F.col("at"), F.col("_size"), F.col("_at"), rules))
             .select(F.col("group").alias("a"), "b").unionByName(members.toDF("a", "b")).distinct().checkpoint())
    links = verified(_plausible(first, signed, rules).checkpoint(), docs, rules).checkpoint()

    # What is left: groups that share a shingle and still hold different classes.
    everyone = grouped.select("id", "group").join(postings.select("group").distinct(), "group", "left_semi")
    placed = _classes(everyone, links).checkpoint()
    still = postings.join(placed, "group").select("token", "at", "size", "id", "component")
    open_tokens = (still.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low <> high").select("token"))
    still = still.join(open_tokens, "token")
    # The smaller set of a similar pair has a common shingle among even fewer of its first ones.
    small = (still.where(F.col("size") - F.col("at") >= _needed(F.col("size"), F.col("size"), rules))
             .toDF("token", "_at", "_size", "b", "_component"))
    ordered = (F.col("size") > F.col("_size")) | ((F.col("size") == F.col("_size")) & (F.col("id") > F.col("b")))
    rest = (still.join(small, "token").where(ordered & (F.col("component") != F.col("_component")))
            .where(_can_meet(F.col("size"), F.col("at"), F.col("_size"), F.col("_at"), rules))
            .select(F.col("id").alias("a"), "b").distinct().checkpoint())
    links = links.unionByName(verified(_plausible(rest, signed, rules).checkpoint(), docs, rules)).checkpoint()

    named = _classes(grouped.select(*same_set, "id"), links).drop("id")
    same = (F.col("s.set_a") == F.col("c.set_a")) & (F.col("s.set_b") == F.col("c.set_b")) \
        & (F.col("s.n_shingles") == F.col("c.n_shingles"))
    return (signed.drop("prefix").alias("s").join(named.alias("c"), same, "left")
            .select("s.doc_id", "s.n_shingles", F.coalesce("c.component", "s.doc_id").alias("component_id")))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return similarity_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
