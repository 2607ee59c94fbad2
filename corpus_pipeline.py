"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in shared
storage, so losing an executor never requires recomputing more than one stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from farefence.llm import jobs, mixing, paragraph_dedup, quality_rules, simhash
from farefence.sources.workspace import materialize_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, plus outliers within each language and source."""
    return quality_rules.drop_outliers(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the row with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text already seen in earlier documents and drop any documents left empty."""
    deduplicated = paragraph_dedup.deduplicate_text(docs)
    return deduplicated.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4096-token sequence."""
    return jobs.packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_text),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = jobs.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
