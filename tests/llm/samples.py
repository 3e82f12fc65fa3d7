"""Small test corpora. All prose, insults, low-quality text and URLs are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_arrow_table, table

TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}
TABLE_SCHEMAS = {
    "documents": TEXT_SCHEMA | {"lang": "string", "source": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

SYLLABLES = {
    "north": "ka ri ton mel sa bur en gal".split(),
    "south": "zé lu quo pi vaz ñu che wy".split(),
}
FUNCTION_WORDS = {"north": ["the", "of", "and"], "south": ["el", "que", "los"]}
INSULTS = ("dimwit", "numbskull", "blockhead")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "A b C d",
    "a b\x1cc\x85d e \x00 f",
    "İstanbul ΟΔΟΣ Straße é ǅ 漢字 🛫 I'LL pay 12.50",
    "<|endoftext|>x<|ENDOFTEXT|> <|startoftext|>",
    "z" * 3001,
    "la " * 999,
    "same line\n\nsame line\n same line\nsame line\r\n#*$%&|<>",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "fields",
    "row",
    "other",
    "match",
    "entry",
    "part",
    "classified",
    "copy",
    "hash",
    "bytes",
    "a.b",
)


def generate_prose(seed: int, num_words: int = 120, lang: str = "north") -> str:
    """Generate deterministic eight-word sentences in which a quarter of the words are function words."""
    rng = Random(f"{lang}{seed}")

    def generate_word(index: int) -> str:
        content_word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        return (
            rng.choice(FUNCTION_WORDS[lang]) if index % 4 == 1 else content_word
        ) + "." * (index % 8 == 7)

    return " ".join(map(generate_word, range(num_words)))


def replace_words(text: str, replacements: dict[int, str]) -> str:
    """Replace the words at the given indices."""
    return " ".join(
        replacements.get(index, word) for index, word in enumerate(text.split(" "))
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, TEXT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in :data:`CONFLICTING_COLUMN_NAMES`."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that each column added by :func:`with_conflicting_columns` appears exactly once and is unchanged."""
    assert df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES)
    ).distinct().collect() == [CONFLICTING_COLUMN_NAMES]


def make_edge_case_corpus() -> dict[str, list[tuple]]:
    """Build the rows of the edge-case corpus, keyed by table name.

    Document IDs below 100 are clean, 1xx are toxic, 2xx are low quality, 3xx are exact or near duplicates of
    document 0, and 4xx are edge cases.
    """

    def lang(doc_id: int) -> str:
        return "south" if doc_id % 5 == 4 else "north"

    texts = {n: generate_prose(n, lang=lang(n)) for n in range(80)}
    for n in range(100, 130):
        texts[n] = replace_words(
            generate_prose(n, lang=lang(n)),
            {n % 50: INSULTS[n % 3], 70: INSULTS[n % 2]},
        )
    texts |= {n: generate_prose(n).replace(" ", "$$$ ") for n in range(200, 224)}
    texts |= {
        300: texts[0],
        301: replace_words(texts[0], {60: "changed"}),
        302: texts[0].replace("ka", "Ka"),
    }
    texts |= dict(enumerate([*EDGE_CASE_TEXTS, generate_prose(400, 30_000)], 400))
    body = f"<p>{generate_prose(0, 40)}</p>\r\n\r\nWARC/1.1\r\né"
    urls = [
        None,
        "no scheme/en/",
        "HTTP://WWW.Example.COM/en/A?x=/fr/#y",
        "https://shop.example.com/en/a b\nc",
        "https://notexample.com/en/",
        "https://example.com",
        "ftp://net/fr/",
        "https://É.example.net?/es/",
        "https://example.net:80/es/",
    ]
    payloads = [body, body, None, "", "x" * 99, "x" * 99, "é" * 50, "é" * 50, body]
    sources = [None, "big", "big", "small"]
    labels = [(n, int(n // 100 != 2), int(n // 100 == 1)) for n in texts if n < 402]
    return {
        "documents": [
            (n, text, lang(n) if n % 7 else None, sources[n % 4])
            for n, text in texts.items()
        ],
        "labels": [*labels, (402, None, None), (9999, 0, 1)],
        "pages": list(zip(range(9, 0, -1), urls, payloads)),
    }


def write_corpus(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table in :data:`TABLE_SCHEMAS` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
