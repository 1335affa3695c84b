"""Small synthetic corpora for tests."""

import random

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "key",
    "count",
    "score",
    "size",
    "spans",
    "word",
    "start",
    "ids",
)

SYLLABLES = {
    "en": "th he in er an ing ou wh sh ly ed".split(),
    "de": "sch ein ung keit ü ä ß pf tz ver lich".split(),
    "fr": "eau é è ç oi ment que eux ai ê elle".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "a",
    "Two words",
    "  It's 10,000.50 €;  isn't\tit?\n\n\nWe'll SEE.  ",
    "İstanbul ǅ ΣΟΦΟΣ STRAẞE É é ́x",
    "no  break  em　 wide\u0085 next  line  x\x1c \x1f y",
    "漢字かな交じり文、空白なし。😀👩‍👩‍👧 \x00 nul",
    "<|endoftext|> and <|startoftext|>.",
    "1234567890 !!! ... ???",
    "x" * 3000,
    "ab " * 700,
]


def generate_text(seed, num_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed}-{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Build (id, text) rows with nulls, duplicate rows and IDs, extreme IDs and very long text."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, generate_text(n, 3 * n)) for n in range(20, 45)),
    ]
    rows += [
        (50, generate_text("long", 40_000)),
        (51, None),
        (2**63 - 1, "last"),
        (-(2**63), "first"),
    ]
    rows += [
        (None, generate_text("no id", 90)),
        (None, None),
        (21, "the same id with another text"),
    ]
    return rows + [rows[-8], rows[-9], (60, rows[-10][1])]


def documents(spark, rows, partitions: int = 3):
    """Build a partitioned DataFrame of ``rows``, with extra columns to expose name collisions."""
    df = frame(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions, "doc_id")
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, "a.b"))
    )
