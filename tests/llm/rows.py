"""Small document tables that tests build, odd rows included."""

from __future__ import annotations

import random

WORDS = "river stone paper light window garden silver market winter engine letter bridge forest candle harbour".split()

#: Null, empty, blank, non-Latin, repeated and clashing texts, made up for tests.
ODD_TEXTS = [
    None, "", " \t\n\v\f\r ", "one", "ÄÖ ßtraße x y İSTANBUL ΣΑΣ", "a\x00b \x1c\x1d z", "🙂🙂 👩‍👩‍👧 ok",
    "tab\tand\nline\r\nends", "ALL CAPS!! ALL CAPS!! ALL CAPS!!", "'s don't we'll I'D   spaces  ", "١٢٣ ४५६ Ⅷ ½",
]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ly", "."]) for _ in range(words))


def documents(spark, texts, first_id=0, **columns):
    """A documents table with one row per text and a column that is not needed."""
    rows = [(first_id + i, t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id long")
