"""Small document tables built by the tests, with the odd rows every operator must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "an er the tion ñi éa or und La Se über 12 7 ze ko mi".split()


def prose(rng: random.Random, n_words: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)]
    return "".join(w + rng.choice([" ", " ", " ", ", ", ".\n", "\t"]) for w in words)


def odd_texts(rng: random.Random) -> list[str | None]:
    """Null, empty, blank, one-word, repeating, symbol-laden and long texts, and a copy."""
    long_text = prose(rng, 6000)
    return [
        None, "", " \n\t ", "one", "a b c", "a b c a b c", "x" * 3000, "# * | < >\n# * | < >\n",
        "İstanbul K ſ     \U0001f600 é", "the same line\nthe same line\n\nthe same line",
        long_text, prose(rng, 200), long_text,
    ]


def documents(spark, texts, source="site"):
    rows = [(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def write_documents(docs, folder) -> str:
    """Store ``docs`` as the ``documents`` table of a folder; returns the folder."""
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)
