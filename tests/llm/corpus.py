"""Small made-up tables for the corpus operators."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "du", "ki", "lo", "me", "nor", "pa", "ster") for b in ("n", "rt", "sk", "v", "x", "gel", "mi", "tu")]


def prose(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


#: Texts that are missing, empty, very short, very long or repeated.
ODD = [None, "", " \n\t ", "one", "One two", "É ü 日本語 😀", "same same same", "same same same", prose(1, 20000)]


def documents(spark, texts, **more):
    """A ``documents`` table with ids from 0; ``more`` gives further columns, the same value in each row."""
    names = ["doc_id", "text", "lang", "source", "n_chars", *more]
    rows = [(i, t, "en", "a" if i % 3 else None, None if t is None else len(t), *more.values()) for i, t in enumerate(texts)]
    kinds = ["long", "string", "string", "string", "long", *("string" for _ in more)]
    return spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


#: Column names that the operators use inside.
CLASHING = {"row_key": "x", "score": "x", "words": "x", "label": "x", "lines": "x", "id": "x"}
