"""Builders for small test corpora. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """bytes cell component cut doc doc_digest doc_rank draw end findings fingerprint first
    holder ids kept leader line lines n_words node owner position queue rank result score size
    start""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ño ßa".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, very long and unusual texts with null, duplicate and extreme ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, "x"),
        (905, "One TWO three"),
        (906, generate_text(906, 60_000)),
        (907, "a" * 3000),
        (908, "ab " * 700),
        (909, "金の価格は上がった。" * 40 + "\x00\x00 😀  İSTANBUL  ΟΔΟΣ é   end"),
        (
            910,
            "it's 12,345  <|endoftext|>\n\n<|endoftext|> we'll\n\n\nsee <|startoftext|>x ́",
        ),
        (911, generate_text(911, 50)),
        (911, generate_text(911, 50)),
        (911, generate_text(912, 50)),
        (None, generate_text(911, 50)),
        (None, generate_text(913, 50)),
        (None, None),
        (-(2**62), generate_text(914, 50)),
        (2**62, generate_text(914, 50)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return (
        spark.createDataFrame(full_rows, DOCUMENT_SCHEMA)
        .repartition(n_partitions)
        .checkpoint()
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset, so comparisons ignore order but count duplicates."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
