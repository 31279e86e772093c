"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni ma mi".split(),
    "bb": "sch ber ung ein zer pf ach keit öl über".split(),
    "cc": "да не ро ли ст во жи ём щу бы".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """bucket component_id content count document first found host kept key labels
    leaks matches n_words node page rank record repeat row score size tokens turn words""".split()


def generate_text(n_words: int, seed: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_word_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.randrange(4)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Return rows covering nulls, blanks, unusual characters, very long text and duplicate rows/IDs."""
    duplicate_text = generate_text(30, seed=-1)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (9004, "12 + 30 = 42!"),
        (
            9005,
            "ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} 漢字 😀 a\0b \x1c \x85 x\xa0y "
            * 3,
        ),
        (9006, generate_text(60_000, seed=9006)),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, generate_text(20, seed=9007)),
        (None, duplicate_text),
        (None, generate_text(25, seed=9008)),
        (None, None),
        (-5, "Ka"),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow documents table from (doc_id, text[, lang]) tuples."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=len(row[1] or "")) for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(make_documents_table(rows)).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def write_corpus(
    output_dir: Path, rows: list[tuple], items: list[str | None] = ()
) -> str:
    benchmark = {
        "item_id": pa.array(range(len(items)), "int64"),
        "text": pa.array(items, "string"),
    }
    pq.write_table(pa.table(benchmark), output_dir / "benchmark.parquet")
    table = make_documents_table(rows)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(rows), "string"))
    pq.write_table(table, output_dir / "documents.parquet")
    return str(output_dir)


def read_rows(
    data_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
