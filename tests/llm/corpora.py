"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedloom.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "block target origin size key group row line site host words windows lines score item items "
    "gram shard part passes rank position count kept component_id removed_lines _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 345 ...",
    "a" * 300,
    "\0" * 120,
    "ab " * 90,
    "non\xa0breaking spaces\x85are\x1cnot blanks",
    "Ünï çödé 漢字 🙂 " * 12,
]


def make_random_text(seed: int, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new tokens."""
    tokens = text.split(" ")
    for position in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def make_overlapping_texts(seed: int, n_documents: int) -> dict[int, str | None]:
    """Generate texts from randomly overlapping excerpts of a few passages, plus edge cases."""
    rng = random.Random(seed)
    passages = [make_random_text(seed * 100 + i, 80, "abcé") for i in range(5)]

    def sample_excerpt() -> str:
        start = rng.randrange(400)
        excerpt = rng.choice(passages)[start : start + rng.randrange(20, 400)]
        return excerpt.replace(" ", rng.choice([" ", " ", " ", "\n", "  "]))

    texts = [
        " ".join(sample_excerpt() for _ in range(rng.randint(1, 4)))
        for _ in range(n_documents)
    ]
    texts += EDGE_CASE_TEXTS * 2 + texts[:3]
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-1000, 1000), len(texts) - 2)]
    return dict(zip(doc_ids, texts))


def make_documents_df(
    spark: SparkSession, rows: dict[int, str | None] | list[dict]
) -> DataFrame:
    """Build a documents DataFrame from an ID-to-text mapping or rows that may omit columns."""
    if isinstance(rows, dict):
        rows = [{"doc_id": doc_id, "text": text} for doc_id, text in rows.items()]
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
