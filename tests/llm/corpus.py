"""Small synthetic test corpora covering common edge cases."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "spans",
    "block",
    "shard",
    "score",
    "ids",
    "start",
    "length",
    "piece",
    "data",
    "fold",
    "digest",
    "text_hash",
    "class_id",
    "label",
    "symbols",
    "satisfied",
    "key",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  two spaces,\n\n\n a run of breaks and a tail   ",
    "ÉCOLE Straße ΟΔΟΣ İstanbul é ́x",
    "wide   space 　 and\u0085  breaks\x1c\x1f é\n é é",
    "日本語の文章には空白がない。😀👩‍👩‍👧 123456 ½ \x00 nul",
    "a forged <|endoftext|> separator",
    "x" * 5000,
    "echo " * 3000,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ta", "ren", "mo", "lis", "ku", "ve", "dor", "an", "pi", "esh"]
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case and very long texts, a duplicate row, and null and extreme IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40 * seed) for seed in range(1, 12)),
        generate_text(0, 60_000),
    ]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-2],
        (None, generate_text(20, 30)),
        (-(2**63), generate_text(21, 9)),
        (2**63 - 1, "last"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition ``doc_id``/``text`` DataFrame with conflicting extra column names."""
    ids, texts = zip(*rows) if rows else ((), ())
    arrow_table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return spark.createDataFrame(arrow_table).repartition(3).select("*", *extra_columns)
