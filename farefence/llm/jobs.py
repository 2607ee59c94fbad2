"""Job entry points that run each operator on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding). A job requires only the tables it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from farefence.llm import (
    language_id,
    mixing,
    packing,
    paragraph_dedup,
    quality_ranking,
    quality_rules,
    simhash,
    token_shards,
    top_k_search,
    toxicity,
)
from farefence.llm.piece_lattice import Vocabulary
from farefence.llm.tokenizing import TextEncoder, vocabulary_path
from farefence.sources.outputs import OutputFolder
from farefence.sources.tables import read_parquet, table_path
from farefence.sources.workspace import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"
END_ID = 1

_FOLDS, _HELD_OUT_FOLD = 4, 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return read_parquet(spark, table_path(data_dir, name))


def standard_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the encoder with the tokenizer and end-of-document token used for training data."""
    return TextEncoder.from_file(vocabulary_path(TOKENIZER_FILE, tokenizer_dir), END_ID)


def _fold() -> Column:
    return crc32(col("doc_id").cast("string")) % _FOLDS


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(_fold() != _HELD_OUT_FOLD)


def _is_held_out() -> Column:
    return _fold().eqNullSafe(_HELD_OUT_FOLD).alias("held_out")


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove text duplicated from earlier documents and report the removed spans."""
    return paragraph_dedup.remove_duplicate_spans(
        read_table(spark, data_dir)
    ).selectExpr(
        "row.doc_id",
        "text",
        "size(removed) > 0 AS has_repeats",
        "bigint(coalesce(length(row.text) - length(text), 0)) AS removed_chars",
        "removed AS removed_spans",
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity: 0 is harmless, 1 toxic and 2 densely toxic."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.fit_severity(docs, labels, "toxic", split_top_grade=2)
    return toxicity.score_severity(docs, model)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    grouped = simhash.group_near_duplicates(read_table(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return grouped.select("doc_id", fingerprint_hex, "component_id", "group_size")


def token_shard_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token shards, then read them back for per-document offsets, counts and checksums."""
    shard_dir = OutputFolder.for_job(spark, "token_shards", output_dir).path
    encoder = standard_encoder(tokenizer_dir)
    token_shards.write_token_shards(read_table(spark, data_dir), shard_dir, encoder)
    tokenized_docs = token_shards.read_token_shards(spark, shard_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the held-out fold's labels."""
    labels = _filter_training_rows(read_table(spark, data_dir, "labels"))
    features = quality_ranking.extract_features(read_table(spark, data_dir))
    preferences = quality_ranking.preferences_from_labels(labels, "quality")
    ranker = quality_ranking.fit_ranker(features, preferences)
    reject_share = quality_ranking.estimate_low_quality_share(
        features, ranker, labels, "quality"
    )
    scored = quality_ranking.score_quality(features, ranker, reject_share=reject_share)
    predicted = col("kept").cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(), "score", predicted, "strength")


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained without the held-out fold."""
    docs = read_table(spark, data_dir)
    vocabulary = Vocabulary.from_sentencepiece(
        vocabulary_path(PIECES_FILE, tokenizer_dir)
    )
    model = language_id.fit_languages(_filter_training_rows(docs), vocabulary)
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score")


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece a sequence and offset, replacing its token IDs with a checksum."""
    pieces = packing.split_into_pieces(docs, standard_encoder(tokenizer_dir))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing_plan(read_table(spark, data_dir), tokenizer_dir)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers for its language and source."""
    results = quality_rules.evaluate_documents(read_table(spark, data_dir))
    return results.select(
        "doc_id", *quality_rules.STATISTICS, "base_failed", "kept", "distance"
    )


def mixture_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and selection flag for a rebalanced 50% token sample."""
    profiled = mixing.profile_documents(read_table(spark, data_dir))
    projected = materialize(
        profiled.select("row.doc_id", "document", *mixing.TARGETS, "n_tokens")
    )
    return mixing.sample_mixture(projected).drop("document")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product matches for every 50th embedding, quantized to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k_search.quantize("embedding", 256).alias("vector")
    )
    return top_k_search.search_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
