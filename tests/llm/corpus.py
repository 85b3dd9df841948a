"""Builders for test corpora. All texts, languages, low-quality content and toxic terms are synthetic."""

import random

from pyspark.sql import DataFrame

from tests.compare import make_frame

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "pe", "wa", "hi", "ko", "ma"],
    "bb": ["sch", "ung", "ei", "ver", "ü", "ck", "ber", "tz", "au", "pf", "ge", "ß"],
    "cc": ["да", "ни", "ст", "ко", "ва", "ре", "мо", "ть", "лю", "жи", "ны", "по"],
}
# Output and internal column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "id",
        "key",
        "value",
        "size",
        "score",
        "digest",
        "data",
        "node",
        "rank",
        "group",
        "hits",
        "spans",
    ),
    *(
        "label",
        "part",
        "ids",
        "before",
        "rejected",
        "contaminated",
        "epoch",
        "slot",
        "kept",
        "original",
        "a.b c",
    ),
)


def prose(chance: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(chance.choices(SYLLABLES[lang], k=chance.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(chance: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[chance.randrange(len(words))] = prose(chance, 1) + "x"
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_documents(texts: list[str | None], first_id: int = 0) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, first_id)]


def edge_case_documents(first_id: int = 9000) -> list[dict]:
    """Return edge cases: nulls in every column, texts without words, a very long text, and a duplicate row and ID."""
    rng = random.Random(11)
    texts = [
        None,
        None,
        "",
        "",
        " \t\n",
        "12 34 !?",
        "ka",
        "𠮷 \x00 é İ",
        prose(rng, 40_000),
    ]
    duplicate = make_document(first_id + 20, prose(rng, 90))
    return [
        *make_documents(texts, first_id),
        *(duplicate, dict(duplicate), {**duplicate, "text": prose(rng, 90)}),
        make_document(None, prose(rng, 90)),
        make_document(first_id + 21, prose(rng, 90), lang=None, source=None),
        make_document(None, None, None, None),
    ]


def make_corpus_frame(
    spark, rows: list[dict], row_schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those used by the operators."""
    return make_frame(spark, row_schema, rows).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_extra_columns_preserved(
    rows: list[dict], replaced: tuple[str, ...] = ()
) -> None:
    assert all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )
