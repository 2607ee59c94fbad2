"""Small test corpora. All texts are synthetic, including the garbled and toxic ones."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from farefence.sources.literals import create_literal_df

SYLLABLES = "ba re mi to lu ka sen dor vi pa nel os ti gra um e".split()
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row document start end digest fingerprint score kept label features words cohort cell topic"
    " n_tokens probability selected removed piece length ids offset serial split is_first a.b`c"
).split()


def generate_text(
    seed: Hashable, num_words: int = 120, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate a deterministic line of synthetic words from a seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, suffix: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"x{n}x{suffix}" if n in positions else w for n, w in enumerate(text.split(" "))
    )


# (doc_id, text) pairs covering nulls, blanks, duplicate rows, a reused ID and a very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\r"),
    (9004, "One"),
    (9005, "ÉCOLE\xa0naïve 中文 🙂 <|endoftext|> 12,5\x00"),
    (9006, generate_text("twice")),
    (9006, generate_text("twice")),
    (9007, generate_text("left")),
    (9007, generate_text("right")),
    (None, generate_text("nameless")),
    (None, None),
    (-4, generate_text("long", 30_000)),
]


def corpus(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    full_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    schema = "doc_id bigint, text string, lang string, source string"
    docs = create_literal_df(spark, full_rows, schema).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    return with_conflicting_columns(docs) if add_conflicting_columns else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def find_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in parent}
