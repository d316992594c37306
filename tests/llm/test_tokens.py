"""Token ids, counts and packing: equal to the reference tokenizers or to brute force, and lossless."""

from __future__ import annotations

import base64
import os
import random
import time
from itertools import combinations

import numpy as np
import pytest
from corpus import CLASHING, ODD, documents, prose
from shoplake.llm import bpe, html_text, packing, token_counts
from tokenizers import Tokenizer

TEXTS = [*ODD, "It's the DOG'S 12,345 ½ x\x1c! don't", "<|endoftext|>hello<|x|>", "ΣΑΣ é", "x" * 3000, "!?" * 300, prose(3)]


def test_word_pieces_equal_the_tokenizer(spark):
    own = {r.doc_id: r for r in bpe.encode_documents(documents(spark, TEXTS, **CLASHING), bpe.default_vocabulary()).collect()}
    theirs = Tokenizer.from_file(bpe.default_vocabulary())
    for i, text in enumerate(TEXTS):
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        assert own[i].ids == ids and own[i].decoded == theirs.decode(ids, skip_special_tokens=False)


def test_any_character_is_encoded_as_by_the_tokenizer():
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        own = bpe.WordPieces(file.read())
    theirs, pick = Tokenizer.from_file(bpe.default_vocabulary()), random.Random(4)
    planes = (0x80, 0x800, 0x3000, 0xD800, 0x20000, 0x110000)
    for _ in range(3000):
        chars = [chr(pick.randrange(0x20, pick.choice(planes))) for _ in range(30)]
        text = "".join(c for c in chars if not 0xD800 <= ord(c) < 0xE000)
        assert own.encode(text) == theirs.encode(text, add_special_tokens=False).ids


def test_long_words_take_linear_time():
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        own = bpe.WordPieces(file.read())
    pick = random.Random(1)
    word = "".join(pick.choices("acgt", k=1_000_000))
    start = time.process_time()
    ids = own.encode_word(word + bpe.END)
    assert time.process_time() - start < 20 and "".join(own.text_of[i] for i in ids) == word + bpe.END


def test_counts_follow_the_best_segmentation(spark):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.5, "▁a": -3.2, "ba": -3.6, "aba": -5.4}

    def best(path: str) -> int:
        found = []
        for n in range(len(path)):
            for cuts in combinations(range(1, len(path)), n):
                parts = [path[i:j] for i, j in zip((0, *cuts), (*cuts, len(path)))]
                if all(p in scores for p in parts):
                    found.append((-sum(scores[p] for p in parts), len(parts)))
        return min(found)[1]

    words = ["a", "ab", "aba", "abab", "bbaab", "abba", "aaaa"]
    assert token_counts.count_words(words, scores) == {w: best("▁" + w) for w in words}
    rows = token_counts.token_counts(documents(spark, [None, "", "ab  aba\nab", "é"], **CLASHING), scores).collect()
    assert [r.n_tokens for r in sorted(rows)] == [0, 0, 2 * best("▁ab") + best("▁aba"), 3]


def test_packing_is_lossless_and_tight(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = packing.byte_encoder(ranks)
    pieces: dict = {}
    for row in packing.packed_sequences(documents(spark, TEXTS, **CLASHING), file, 256).collect():
        ids = np.frombuffer(row.ids, np.int32).reshape(row.n_sequences, 256)
        positions = np.frombuffer(row.positions, np.int32).reshape(row.n_sequences, 256)
        for i in range(row.n_sequences):
            for start, end, doc, at in zip(row.segments[i], row.segments[i][1:], row.doc_ids[i], row.doc_offsets[i]):
                pieces.setdefault(doc, {})[at] = ids[i, start:end].tolist()
                assert positions[i, start:end].tolist() == list(range(end - start))
    for i, text in enumerate(TEXTS):
        assert sum((p for _, p in sorted(pieces[i].items())), []) == [*encoding.encode_ordinary(text or ""), len(ranks)]


def test_long_blank_runs_are_encoded_as_short_ones():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        encoding = packing.byte_encoder({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})
    runs = (" " * 30_000, "\n" * 20_000, " \n\t" * 9_000, "\x1c" * 20_000, "\u3000" * 12_000)
    for text in (a + run + b for run in runs for a in ("", "a", "x ") for b in ("", "b", " b", "\nb", "!")):
        assert packing.encode_text(encoding, text) == encoding.encode_ordinary(text)
    text = "a" + " " * 5_000_000 + "b"
    assert encoding.decode(packing.encode_text(encoding, text)) == text


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.random.default_rng(1).integers(1, 65, 500)
    rooms = []
    for piece in np.argsort(-lengths, kind="stable"):
        fits = [r for r in rooms if r >= lengths[piece]]
        rooms.remove(min(fits)) if fits else None
        rooms.append((min(fits) if fits else 64) - lengths[piece])
    packed = packing.best_fit_decreasing(lengths, 64)
    wanted = sorted(64 - sum(int(lengths[p]) for p in pieces) for pieces in packed)
    assert wanted == sorted(int(r) for r in rooms)


def test_page_layout(spark):
    page = ("<title>x</title><p>One<p>Two &amp; <b>bold</b><br>next<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul><div hidden>no</div>"
            "<table><tr><th>Name<th>N<tr><td>long name<td>1</table><script>var a='</p>'</script>end")
    want = "One\n\nTwo & bold\nnext\n\n- a\n- b\n  3. x\n  4. y\n\nName       N\nlong name  1\n\nend"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<div>" * 5000 + "deep")], "page_id int, html string")
    assert [r.text for r in html_text.extract_text(pages).orderBy("page_id").collect()] == [want, None, "", "deep"]


def test_only_attributes_hide_elements():
    seen = ('title="The hidden valley"', 'class="relative hidden md:block"', "data-style='display:none'", "alt='a style=\"display:none\"'",
            "style='color:red' aria-hidden=true", "href=/hidden/x", 'data-x="1"style="display:block"')
    gone = ("hidden", "HIDDEN=''", 'id="a"hidden', "class=a hidden/", 'style="color:red; Display : none !important"', "style=visibility:hidden")
    assert [html_text.page_text(f"<p {a}>x</p>") for a in seen] == ["x"] * len(seen)
    assert [html_text.page_text(f"<p {a}>x</p>") for a in gone] == [""] * len(gone)
    assert html_text.page_text('<ol title="start=7" start="3"><li>x</ol>') == "3. x"


def test_stray_quotes_hide_no_text():
    page = "<p title=it's>Hello world</p><p>Second</p><p>I don't know</p><p>End</p>"
    assert html_text.page_text(page) == "Hello world\n\nSecond\n\nI don't know\n\nEnd"
    assert html_text.page_text('<a title="a > b">x</a> y<img alt=\'>\'> z') == "x y z"
    assert html_text.page_text('<p class="open>One</p><p>Two</p>') == "One\n\nTwo"
    assert html_text.page_text("1 < 2 <3 and a<b") == "1 < 2 <3 and a<b"
    assert html_text.page_text("a<!-- > -->b<!-- never closed > c") == "ab"


@pytest.mark.parametrize("piece", ['<a "', '<a b="', "<a b='x\" c=\">", '<a b="x" c="> ', "<!", "<!-- ", "<", "</a", "<td>", "<table>", "<b a=", "&", "<p"])
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    html_text.page_text(piece * (500_000 // len(piece)) + ">")
    assert time.process_time() - start < 10


def test_cells_keep_their_lines():
    cell = "<td><h1>Head</h1><p>One</p><p>Two</p><ul><li>a<li>b</ul></td>"
    assert html_text.page_text(f"<table><tr>{cell}</table>") == "Head\n\nOne\n\nTwo\n\n- a\n- b"
    inner = "<table><tr><td>a<td>bb<tr><td>ccc<td>d</table>"
    assert html_text.page_text(f"<table><tr><td>left<td>{inner}</table>") == "left  a    bb\n      ccc  d"


def test_spanning_cells():
    page = ("<table><tr><th rowspan=2>Year<th colspan=2>Sales of all shops<th>Note<tr><td>north<td>south<td>x"
            "<tr><td>2020<td>1<td>2<td>y</table>")
    assert html_text.page_text(page) == ("Year  Sales of all shops  Note\n      north  south        x\n2020  1      2            y")
    wide = "w" * 90
    assert html_text.page_text(f"<table><tr><td>{wide}<td>1<tr><td>a<td>2</table>") == f"{wide}  1\na{' ' * 91}2"
    assert html_text.page_text("<table><tr><td colspan=400>a<td>b<tr><td>c</table>") == "a  b\nc"


def test_list_numbers():
    assert html_text.page_text("<ol start=12345><li>a<li>b<li value=7>c<li>d</ol>") == "12345. a\n12346. b\n7. c\n8. d"
    assert html_text.page_text("<ol start=-1><li>a<li>b</ol>") == "-1. a\n0. b"


def test_tables_of_mostly_padding_stay_small():
    page = f"<table><tr><td>{'w ' * 200_000}<td>1{'<tr><td>a<td>b' * 5000}</table>"
    assert len(html_text.page_text(page)) < 500_000


def test_no_pages(spark):
    assert html_text.extract_text(spark.createDataFrame([], "html string, page_id int, text string, row_key int")).collect() == []
