"""Small made-up documents with every kind of odd row."""

from __future__ import annotations

WORDS = "river stone amber window garden copper velvet morning thunder paper lantern meadow silver harbor winter".split()


def prose(seed: int, words: int) -> str:
    """Made-up text that hardly repeats itself between seeds."""
    found, state = [], seed * 7919 + 17
    for _ in range(words):
        state = (state * 1103515245 + 12345) % (1 << 31)
        found.append(WORDS[(state >> 8) % len(WORDS)] + str((state >> 16) % 97 % 10).translate(str.maketrans("0123456789", "abcdefghij")))
    return " ".join(found)


def documents(spark, rows, extra: str = ""):
    """``rows`` of ``(doc_id, text, lang, source)`` as a documents table, with an extra clashing column."""
    full = [(i, t, lang, source, None if t is None else len(t), 1.0) for i, t, lang, source in rows]
    schema = f"doc_id long, text string, lang string, source string, n_chars long, `{extra or 'score'}` double"
    return spark.createDataFrame(full, schema)
