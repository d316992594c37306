"""Source divergence equals a plain recomputation with whole numbers, also when it is cut into chunks and blocks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from corpus import CLASHING, ODD, prose
from shoplake.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in [*CLASHING, "term", "n", "part", "total"])


def table(spark, rows):
    return spark.createDataFrame([(i, *r, *["x"] * (len(CLASHING) + 4)) for i, r in enumerate(rows)], SCHEMA)


def plain(rows, min_docs: int) -> set:
    """The same report by loops over every term of every pair."""
    uses, users = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        uses[lang or "", source or ""].update(terms)
        users[lang or ""].update(set(terms))
    out = set()
    for lang, docs in users.items():
        kept = [t for t in docs if docs[t] >= min_docs]
        groups = {s: c for (g, s), c in uses.items() if g == lang}
        every = sum(groups.values(), Counter())

        def share(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // total for t in kept}

        shares = {s: share(c) for s, c in groups.items()}
        whole = share(every)

        def ranked(part, values):
            return {(lang, source, part, item, value, i) for i, (item, value) in
                    enumerate(sorted(values, key=lambda v: (-v[1], v[0].encode())), 1) if part == "pair" or i <= 10}

        for source, p in shares.items():
            out |= ranked("pair", [(o, sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept)) for o, q in shares.items() if o != source])
            out |= ranked("term", [(t, (p[t] - whole[t]) ** 2 // (p[t] + whole[t])) for t in kept if groups[source][t] and p[t] > whole[t]])
    return out


ROWS = [*((t, "en", "odd") for t in ODD), (None, None, None), ("", "de", "a"), ("B b", "de", "b"), ("only here", "fr", "x"),
        *((prose(i % 25, 40 + i).replace("0", " É").upper(), ("en", "es", None)[i % 3], f"s{i * i % 7}") for i in range(90)),
        *((prose(5), "en", "copies") for _ in range(40))]


@pytest.mark.parametrize(("min_docs", "rows_at_once", "sources_at_once"), [(3, 50_000, 256), (2, 7, 2), (10, 50_000, 256)])
def test_equals_plain_recomputation(spark, monkeypatch, min_docs, rows_at_once, sources_at_once):
    monkeypatch.setattr(source_divergence, "ROWS_AT_ONCE", rows_at_once)
    monkeypatch.setattr(source_divergence, "SOURCES_AT_ONCE", sources_at_once)
    found = [tuple(r) for r in source_divergence.divergence(table(spark, ROWS), min_docs).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(ROWS, min_docs)


def test_no_documents(spark):
    assert source_divergence.divergence(table(spark, [])).collect() == []


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "PIECE", 10)
    text = "word éèê longerthanapiece x  ".encode() * 9
    assert [t for p in source_divergence.pieces(text) for t in source_divergence.TERM.findall(p)] == text.split()


def test_shares_of_very_large_counts():
    counts = [0, 5, 10 ** 12, 3 * 10 ** 14]
    want = [1 + 10 ** 9 * (c + 2) // (10 ** 15 + 14) for c in counts]
    assert source_divergence.shares(source_divergence.np.array(counts), 10 ** 15, 7).tolist() == want
