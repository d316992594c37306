"""Decontamination, quality rules and the similarity join against brute force, on texts that include odd ones."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

from corpus import CLASHING, ODD, documents, prose
from pyspark.sql import functions as F
from shoplake.llm import decontaminate, jaccard_join, quality_rules
from shoplake.llm.columns import LOWER, UPPER

FOLD = str.maketrans(UPPER, LOWER)


def test_contamination_matches_brute_force(spark):
    items = [prose(7, 30), "Short Item", "", None, prose(8, 14), *(prose(20 + n, n) for n in range(1, 13))]
    texts = [*ODD, prose(3) + " " + items[0] + " " + prose(4), "a short, ITEM here", prose(5, 400) + " " + items[4], items[0].upper(),
             *(f"{prose(40 + n, 9)} {items[4 + n]} {prose(60 + n, 9)}" for n in range(1, 13))]
    table = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(FOLD))
    grams = {}
    for i, item in enumerate(items):
        words = split(item)
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            grams.setdefault(tuple(words[k:k + size]), set()).add(str(i))
    got = {r.doc_id: r for r in decontaminate.report(documents(spark, texts, **CLASHING), table).collect()}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for gram, owners in grams.items():
            for k in range(len(words) - len(gram) + 1):
                if tuple(words[k:k + len(gram)]) == gram:
                    hit.update(range(k, k + len(gram)))
                    found |= owners
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(words), len(hit), sorted(found))
    first = table.where("item_id < 5")  # single words occur in the other texts too
    kept = {r.doc_id: r.text for r in decontaminate.remove_contamination(documents(spark, texts, **CLASHING), first).collect()}
    assert kept[11] == prose(5, 400) and kept[8] == ODD[8] and kept[0] is None and 9 not in kept


def test_rules_count_as_brute_force_and_drop_boilerplate(spark):
    footer = "All rights reserved by the owners of this page and site"
    texts = [*ODD, *(f"{prose(100 + i, 30)}\n{footer} {i}" for i in range(40)), f"tiny\n{footer} 7", "a b c d e f\n" * 9,
             *[prose(50, 40) + "\n" + prose(51, 30)] * 60]
    got = {r.doc_id: r for r in quality_rules.verdicts(documents(spark, texts, **CLASHING)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        times = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {j for k in range(len(words) - 4) if times[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(again))
        assert (got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines) == (
            sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
    assert not got[49].kept and not got[50].kept
    assert all(got[i].kept for i in range(9, 49)) and all(got[i].kept for i in range(51, 111))
    left = {r.doc_id: r.text for r in quality_rules.filter_documents(documents(spark, texts)).collect()}
    assert left[12] == prose(103, 30) and left[60] == texts[60]


def _on_one_host(spark, texts):
    return documents(spark, texts).withColumn("source", F.lit("a"))


def test_copies_do_not_shield_a_host_from_the_rules(spark):
    footer = "Imprint and contact"
    pages = [*(f"{prose(300 + i, 20)}\n{footer}" for i in range(30)), f"{prose(7, 10)}\n" + f"{footer}\n" * 12]
    kept = {r.doc_id for r in quality_rules.filter_documents(_on_one_host(spark, pages + [prose(50, 40)] * 400)).collect()}
    assert kept == set(range(30)) | set(range(31, 431))


def test_long_lines_need_a_smaller_share_than_short_ones(spark):
    long, short = "Sign up for our letter and never miss a story", "Read more"
    texts = [prose(400 + i, 60) + (f"\n{long}\n{short}" if i < 24 else "") for i in range(300)]
    left = {r.doc_id: r.text for r in quality_rules.filter_documents(_on_one_host(spark, texts)).collect()}
    assert left == {i: t.replace(f"\n{long}", "") for i, t in enumerate(texts)}


def test_pages_that_hold_little_but_a_shared_line_count_one_by_one(spark):
    shared = prose(1, 60)
    texts = [f"{prose(700 + i, 12)}\n{shared}" for i in range(30)] + [prose(800 + i, 30) for i in range(970)]
    kept = {r.doc_id for r in quality_rules.filter_documents(_on_one_host(spark, texts)).collect()}
    assert kept == set(range(30, 1000))


def test_removed_lines_match_brute_force(spark):
    """Without copies, documents that hold a line are as many as differ in the rest of their lines."""
    pick, rules = random.Random(3), quality_rules.RULES
    pool = [prose(900 + i, n) for i, n in enumerate([2, 3, 6, 7, 8, 9, 12, 20])]
    texts = []
    for i in range(400):
        lines = [prose(1000 + 3 * i + k, 15) for k in range(3)] + [x for k, x in enumerate(pool) if pick.random() < 0.02 * (k + 1)]
        pick.shuffle(lines)
        texts.append("\n".join(lines))
    normal = lambda line: re.sub("[0-9]+", "0", line.lower())
    docs_of = Counter(line for text in texts for line in {normal(x) for x in text.split("\n")})
    share = lambda line: rules.max_long_share if len(line.split()) >= rules.long_line_words else rules.max_share
    gone = {line for line, n in docs_of.items() if n > rules.min_docs and n > len(texts) * share(line)}
    assert 0 < len(gone) < len(pool)
    left = {r.doc_id: r.text for r in quality_rules.filter_documents(_on_one_host(spark, texts)).collect()}
    assert left == {i: "\n".join(x for x in t.split("\n") if normal(x) not in gone) for i, t in enumerate(texts)}


def test_edited_copies_keep_their_lines(spark):
    lines = [prose(500 + i, 10) for i in range(15)]
    family = []
    for i in range(300):
        words = [line.split() for line in lines]
        for k in range(3):
            words[(i * 7 + k * 4) % 15][(i + k) % 10] = f"new{'abcdefghij'[i % 10]}{'abcdefghij'[i // 10 % 10]}{'abc'[i // 100]}"
        family.append("\n".join(map(" ".join, words)))
    texts = family + [prose(600 + i, 30) for i in range(100)]
    left = {r.doc_id: r.text for r in quality_rules.filter_documents(_on_one_host(spark, texts)).collect()}
    assert left == dict(enumerate(texts))


def _family(base: list[str], edits: int, seed: int) -> str:
    words = list(base)
    for k in range(edits):
        words[(seed * 37 + k * 53) % len(words)] = f"new{seed}x{k}"
    return " ".join(words)


def test_classes_match_all_pairs(spark):
    base = prose(9, 150).split()
    shared = prose(10, 12)
    texts = [*ODD, *(_family(base, i % 5, i) for i in range(60)), *(f"{prose(200 + i, 25)} {shared}" for i in range(40)),
             " ".join(base).upper(), "one two three", "ONE two\nthree"]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    rows = jaccard_join.similarity_classes(documents(spark, texts, **CLASHING)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_different_rare_shingles_have_different_places(spark):
    texts = [" ".join(f"{name}{i}" for i in range(300_000)) for name in "ab"]
    rows = jaccard_join.signatures(documents(spark, texts), jaccard_join.JoinRules(shingle=1, percent=50)).collect()
    a, b = (set(r.prefix) for r in rows)
    assert len(a) == len(b) == 150_001 and not a & b


def test_shingles_of_few_documents_count_as_common_while_they_fit(spark):
    everywhere, twice = prose(700, 20), prose(701, 20)
    texts = [f"{everywhere} only{i} {twice if i < 2 else ''}" for i in range(300)]
    found = jaccard_join.common_shingles(documents(spark, texts), jaccard_join.JoinRules(common=1, max_common=50))
    assert len(found) == 17 + 17
    found = jaccard_join.common_shingles(documents(spark, texts), jaccard_join.JoinRules(common=1, max_common=20))
    assert len(found) == 17


def test_long_texts_are_compared_in_linear_time(spark):
    size = 200_000
    signed = spark.range(2).select(F.col("id").alias("doc_id"), F.lit(size).cast("long").alias("n_shingles"),
                                   F.sequence(F.col("id"), F.col("id") + size - 1).alias("prefix"))
    pairs = spark.createDataFrame([(1, 0)], "a long, b long")
    start = time.monotonic()
    assert jaccard_join._plausible(pairs, signed, jaccard_join.CONTRACT).count() == 1
    assert time.monotonic() - start < 15


def test_empty_tables(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.report(none, items).count() == quality_rules.verdicts(none).count() == 0
    assert jaccard_join.similarity_classes(none).count() == 0
    assert not decontaminate.report(documents(spark, ODD), items).where("contaminated").count()
