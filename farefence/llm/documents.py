"""Document conventions and helpers shared by the corpus operators.

A corpus is a table with ``doc_id`` and ``text``. Either may be null or non-unique, so together
they form a composite key: rows with the same id and text are duplicates of one document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    nullif,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from farefence.operators.skew import broadcast_if_small
from farefence.sources.workspace import materialize

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"
DOCUMENT_TYPE = "struct<id: bigint, text_hash: bigint>"

_MAX_ID = 2**63 - 1


def words(text: str | Column = "text") -> Column:
    """Tokenize text into words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def document() -> Column:
    """Build the composite document key, which sorts by id with null ids last."""
    return struct(
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("id"),
        xxhash64("text").alias("text_hash"),
    ).alias("document")


def doc_id_of(document_key: Column) -> Column:
    """Extract the original ``doc_id`` from a ``document`` key."""
    return nullif(document_key["id"], lit(_MAX_ID))


def join_document_results(
    docs: DataFrame, results: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Left join ``docs`` to materialized ``results`` on ``document`` and any extra join keys.

    Operators compute on narrow tables and rejoin the text only here. Each input row is packed into
    a ``row`` struct to avoid column name collisions. Results too large to broadcast use a shuffle
    join, where adaptive query execution splits skewed partitions.
    """
    keyed = docs.select(document(), *extra_keys, struct("*").alias("row"))
    return keyed.join(broadcast_if_small(results), keyed.columns[:-1], "left")


def get_max_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the maximum integer ``label`` per ``doc_id``, ignoring null ids and labels."""
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def hash_sample(df: DataFrame, key: Sequence[str], max_rows: int) -> DataFrame:
    """Materialize ``df``, downsampling to approximately ``max_rows`` (never more) if it is larger.

    Rows are filtered by key hash first, so the final limit only processes the sample.
    """
    materialized = materialize(df)
    row_count = materialized.count()
    if row_count <= max_rows:
        return materialized
    bucket = pmod(xxhash64(*key), lit(row_count))
    return materialize(
        materialized.filter(bucket < max_rows).orderBy(bucket, *key).limit(max_rows)
    )


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return the rows for a hash sample of up to ``max_ids`` labelled ids, with their ``label``."""
    sampled_labels = hash_sample(get_max_labels(labels, label_col), ["doc_id"], max_ids)
    return df.join(broadcast(sampled_labels), "doc_id")
