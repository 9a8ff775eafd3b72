"""Helpers for building small synthetic test corpora."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü an er on the".split()

# Null, empty, whitespace-only, very short, multi-byte, periodic and control-character texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS Éh",
    "日本語のテキスト" * 30,
    "a" * 700,
    "tick tock " * 90,
    "nul\0 and \x1c\x85 separators   😀 " * 8,
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    )


def apply_random_edits(text: str, seed: int, n_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def documents(
    spark, texts, ids=None, sources=("web", "books", None), langs=("en", None)
):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (
            doc_id,
            text,
            langs[i % len(langs)],
            sources[i % len(sources)],
            len(text or ""),
        )
        for i, (doc_id, text) in enumerate(zip(ids, texts))
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_conflicting_columns(df, *column_names):
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in column_names))
