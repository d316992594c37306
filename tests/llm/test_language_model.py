"""Document probabilities: equal to exact counts, the same however the model is cut, better than word frequencies."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from corpus import CLASHING, ODD, documents, prose
from shoplake.llm import language_model

TEXTS = [*ODD, *(prose(i % 9, 80) for i in range(30)), "One TWO three", "one two\x0bthree é É"]


def tokens(text: str | None) -> list:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def in_order(scored) -> list:
    return sorted(scored.collect(), key=lambda r: (r.doc_id, r.n_tokens))


def test_scores_follow_exact_counts(spark):
    docs = documents(spark, TEXTS, **CLASHING)
    found = in_order(language_model.score_documents(docs, language_model.train(docs.where("doc_id % 4 > 0"))))
    words, pairs = Counter(), Counter()
    for text in (t for i, t in enumerate(TEXTS) if i % 4):
        words.update(tokens(text))
        pairs.update(zip([None, *tokens(text)], tokens(text)))
    # Pairs are known by the mean count of their level.
    levels: dict = {}
    for pair, count in pairs.items():
        levels.setdefault(sum(language_model.LEVELS <= count), []).append(pair)
    quantised = {p: sum(pairs[q] for q in group) / len(group) for group in levels.values() for p in group}
    total, distinct = sum(words.values()), len(words)
    smoothing = language_model.Smoothing()
    for row, text in zip(found, TEXTS):
        base = score = 0.0
        for before, word in zip([None, *tokens(text)], tokens(text)):
            plain = (words[word] + 0.1) / (total + 0.1 * (distinct + 1))
            base += math.log10(plain)
            score += math.log10((quantised.get((before, word), 0) + smoothing.weight * plain) / (words[before] + smoothing.weight))
        assert (row.n_tokens, row.train_tokens) == (len(tokens(text)), total)
        assert row.n_known == sum(words[w] > 0 for w in tokens(text))
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score == pytest.approx(score, rel=0.02)  # a Bloom filter now and then finds a pair that isn't there


def test_any_number_of_segments_gives_the_same_scores(spark):
    docs = documents(spark, [*TEXTS, *TEXTS[:12]]).selectExpr(f"doc_id % {len(TEXTS)} doc_id", "text")
    model = language_model.train(docs)
    whole = in_order(language_model.score_documents(docs, model))
    cut = in_order(language_model.score_documents(docs, model, segment_bytes=20_000))
    assert len(list(language_model.segments(model, 20_000))) > 2
    assert len(whole) == len(cut) == docs.count()
    for a, b in zip(whole, cut):
        assert (a.doc_id, a.n_tokens, a.n_known) == (b.doc_id, b.n_tokens, b.n_known)
        assert (a.base_score, a.score) == pytest.approx((b.base_score, b.score), rel=1e-9)


def test_one_segment_is_held_at_a_time(spark, monkeypatch):
    docs, built, build = documents(spark, TEXTS), [], language_model.segments

    def watched(*args):
        for segment in build(*args):
            assert not any(vars(earlier) for earlier in built)
            built.append(segment)
            yield segment

    monkeypatch.setattr(language_model, "segments", watched)
    assert language_model.score_documents(docs, language_model.train(docs), segment_bytes=20_000).count() == len(TEXTS)
    assert len(built) > 2


def test_filters_hold_every_pair_and_few_others(spark):
    docs = documents(spark, [prose(i, 400) for i in range(40)])
    segment = next(language_model.segments(language_model.train(docs), 1 << 30))
    words = segment.words
    known = Counter(p for i in range(40) for p in zip(prose(i, 400).split(), prose(i, 400).split()[1:]))
    hashes = dict(zip(known, pair_hashes(known)))
    found = segment.pair_counts(language_model.np.array(list(hashes.values()), dtype=language_model.np.uint64))
    assert (found >= 1).all()
    unseen = language_model.pair_keys(words[:-7], language_model.mix(words[7:]))
    assert (segment.pair_counts(unseen) > 0).mean() < 0.03


def pair_hashes(pairs) -> list:
    np = language_model.np
    out = []
    for pair in pairs:
        data = np.frombuffer(" ".join(pair).encode(), np.uint8)
        a, b, _ = language_model.tokens_of(data, np.array([0, len(data)]))[0]
        out.append(int(language_model.pair_keys(np.array([b]), np.array([a]))[0]))
    return out


def test_nothing_to_learn_or_score(spark):
    docs = documents(spark, TEXTS)
    nothing = docs.where("false")
    untrained = in_order(language_model.score_documents(docs, language_model.train(nothing)))
    assert len(untrained) == len(TEXTS) and not any(r.n_known or r.train_tokens for r in untrained)
    assert language_model.score_documents(nothing, language_model.train(docs)).count() == 0


def test_held_out_documents_are_likelier_than_by_word_frequencies(spark, sf01):
    rows = [r for r in language_model.document_log_probabilities(spark, sf01).collect() if r.held_out]
    assert len(rows) > 50 and sum(r.score for r in rows) > 0.95 * sum(r.base_score for r in rows)
