"""Small test corpora. All texts are synthetic."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    bucket bytes copies copy count digest document draw fingerprint gone group ids kept key leader
    leaf length lines measures offset peers place position rank record row score shard slot step
    counts cuts failed family form n part spans terms text_hash words
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\tWORDS \n",
    "it's we'll THEY'RE 's ' s 12345 3.14 a1b2",
    "a\n\nb \n\n c   d\u0085e  f　　g \x1c\x1d h\n\n",
    "Ünïcödé İß 中文字符 日本語 привет 😀👩‍👩‍👧 é \x00 � ▁mark",
    "<|endoftext|> #*$%&|<> <|endoftext|>",
    "same line\nsame line\n\n\nsame line \nsame line",
    "ha " * 70,
    "a" * 5000 + " " * 3000 + "ab" * 4000,
]


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int = 80, syllables: str = "ka lo mi ren tas ou ver in the"
) -> str:
    """Generate a text of random words with one to three syllables each."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, long_text_words),
                generate_text(1),
                generate_text(1),
                generate_text(2),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(3)),
        (None, generate_text(4)),
        (None, generate_text(1)),
    ]


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def xxhash64(*values: str | int | np.int32 | None) -> int:
    """Reproduce Spark's `xxhash64`: each hash seeds the next, and a Python int is hashed as a long."""
    seed = 42
    for value in values:
        if value is not None:
            encoded = (
                value.encode()
                if isinstance(value, str)
                else np.asarray(value).tobytes()
            )
            seed = xxhash.xxh64_intdigest(encoded, seed)
    return seed - (seed >> 63 << 64)


def sort_rows_null_safe(rows) -> list[tuple]:
    """Convert rows or a DataFrame to tuples, sorted by `repr` to handle nulls."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
