"""Small test corpora. All texts are synthetic, and some are deliberately low quality."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import to_arrow_table, make_df

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_SYLLABLES = "ka lo mi ne su ta ré ño zu be ha ß or en di".split()

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "doc_key doc_no row key tie run place position shard slot root fingerprint words stratum "
    "kept copies rate posterior contaminated name digest payload n_words count"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ÄÖÜ İstanbul K ſ 漢字 😀 no break wide\x1cseparator\x85next nul\x00byte",
    "line\r\nline\r\nline\n \n \nline",
    "again " * 700,
    "a" * 3000,
]


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", "\n", "  "]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int = 1) -> str:
    """Return the text with up to `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def generate_texts_with_duplicates() -> list[str | None]:
    """Generate edge cases, exact and near duplicates, boilerplate and one very long text."""
    base_text = prose(1, 400)
    boilerplate = prose(2, 90)
    long_text = prose(3, 70_000)
    return [
        *EDGE_CASE_TEXTS,
        base_text,
        *(replace_random_words(base_text, seed, seed % 3) for seed in range(12)),
        base_text.upper(),
        *(
            prose(100 + seed, 3 * seed) + boilerplate + prose(200 + seed, seed)
            for seed in range(25)
        ),
        boilerplate + prose(4, 80) * 3,
        *(" ".join(boilerplate.split()[:n_words]) for n_words in (49, 50, 51)),
        long_text,
        long_text[65_000:66_500] + " " + " ".join(long_text.split()[65_490:65_600]),
        "again " * 60,
        *(prose(seed, 120) for seed in range(300, 310)),
    ]


def generate_edge_case_rows(
    texts: list[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign random IDs to the texts, then append duplicate rows, duplicate IDs and null IDs."""
    ids = random.Random(0).sample(range(-5, 3 * len(texts)), len(texts))
    rows = list(zip(ids, texts))
    unique_text = prose(999, 100)
    return [
        *rows,
        rows[-1],
        rows[0],
        (ids[-2], unique_text),
        (None, texts[-3]),
        (None, None),
    ]


def documents(spark, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Build a multi-partition DataFrame with a null `lang` and conflicting column names."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    docs = make_df(
        spark, records, "doc_id bigint, text string, lang string"
    ).repartition(3)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(data_dir: Path, **tables: list[dict]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercase_ascii(text))


def normalize_rows(rows) -> list[str]:
    """Convert an iterable or DataFrame to sorted row reprs for order-independent comparison."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(repr(tuple(row)) for row in local_rows)
