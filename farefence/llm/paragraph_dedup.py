"""Remove paragraphs and passages that duplicate content from an earlier document.

Paragraphs are bucketed by MinHash LSH bands. Candidates that collide in a band are verified by
exact Jaccard similarity and clustered by connected components, and each cluster is kept only in its
first document. Identical paragraphs share a digest and are processed once.

A passage embedded in otherwise different paragraphs does not make them similar. To detect it,
sliding windows are also banded, in runs called stretches, and collisions are verified by exact word
match. A unit is either a paragraph or a stretch.

Only hashes and offsets are shuffled. Text is re-read only where different units collide.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from farefence.llm import minhash
from farefence.llm.documents import (
    DOCUMENT_TYPE,
    WORD,
    doc_id_of,
    document,
    join_document_results,
)
from farefence.llm.minhash import Similarity, Words
from farefence.llm.paragraph_clusters import BLOCK_PARAGRAPHS, cluster_paragraphs
from farefence.llm.tasks import map_batches, iter_utf8_bytes
from farefence.operators.skew import SaltSpec, find_hot_keys, join_lookup, salted_join
from farefence.sources.workspace import materialize, materialize_result

_SPAN_SCHEMA = f"document {DOCUMENT_TYPE}, start bigint, end bigint, digest bigint"
_UNIT_SCHEMA = f"{_SPAN_SCHEMA}, is_paragraph boolean, bands array<bigint>"


def find_duplicate_spans(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_paragraphs: int = BLOCK_PARAGRAPHS,
) -> DataFrame:
    """Return a materialized table of the ``removed`` spans for each ``document`` with duplicates.

    Each span has ``start`` and ``end`` UTF-8 byte offsets and the ``kept_doc_id`` of the first
    document it duplicates. A document's spans are sorted and do not overlap.
    """

    def compute() -> DataFrame:
        extract_units = partial(_extract_units, similarity=similarity)
        units = materialize(
            map_batches(docs.select(document(), "text"), extract_units, _UNIT_SCHEMA)
        )
        collisions = materialize(_find_band_collisions(units))
        candidates = materialize(
            _with_first_document(units.drop("bands"), collisions.select("digest"))
        )
        texts = materialize(_texts_to_verify(docs, candidates))

        clusters = cluster_paragraphs(
            collisions,
            materialize(_build_shingle_sets(texts, similarity.shingle_words)),
            similarity.threshold,
            block_paragraphs,
        ).selectExpr("node.digest", "root.document AS keeper")
        clustered = join_lookup(candidates, clusters, ["digest"], ["document"], "left")
        windows = _with_first_document(
            materialize(_build_window_spans(texts, similarity.passage_words))
        )
        spans = clustered.unionByName(windows, allowMissingColumns=True).selectExpr(
            "document", "start", "end", "coalesce(keeper, first) AS keeper"
        )
        return _merge_spans(spans.filter("keeper < document"))

    return materialize_result(docs.sparkSession, compute)


def remove_duplicate_spans(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_paragraphs: int = BLOCK_PARAGRAPHS,
) -> DataFrame:
    """Return each input ``row`` with its deduplicated ``text`` and the ``removed`` spans.

    Each line is a paragraph, and words are compared after ASCII lowercasing. Documents are ordered
    by ``doc_id``, nulls last, with ties broken by text hash. Duplicates within a document are
    preserved, as is the whitespace around a removed span. Rows with the same id and text count as
    one document and get the same result. Null and empty texts are unchanged, long texts are not
    truncated, and empty input returns an empty result.
    """
    joined = join_document_results(
        docs, find_duplicate_spans(docs, similarity, block_paragraphs)
    )
    text = col("row.text")
    removed = col("removed")
    return joined.select(
        "row",
        when(removed.isNull(), text)
        .otherwise(_remove_spans(text, removed))
        .alias("text"),
        coalesce(removed, array()).alias("removed"),
    )


def deduplicate_text(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Apply ``remove_duplicate_spans``, keeping the schema and dropping rows that lose all words."""
    cleaned = remove_duplicate_spans(docs, similarity)
    retained = cleaned.filter((size("removed") == 0) | col("text").rlike(WORD))
    updated_row = col("row").withField("text", col("text"))
    return retained.withColumn("row", updated_row).select("row.*")


def _extract_units(batch: pa.RecordBatch, similarity: Similarity) -> list:
    """Extract paragraphs and stretches, with their LSH band keys, from a batch of documents."""
    units = []
    band_keys = []
    num_bands = similarity.bands
    for row_index, text in enumerate(iter_utf8_bytes(batch["text"])):
        words = Words.of(text)
        shingles = words.shingles(similarity.shingle_words)
        paragraphs = list(minhash.paragraphs(text, words, similarity.min_words))
        stretches, stretch_keys = minhash.stretches(words, similarity.passage_words)
        for start, stop in paragraphs:
            paragraph_shingles = shingles[start : stop - similarity.shingle_words + 1]
            band_keys.append(
                minhash.band_keys(paragraph_shingles, num_bands, similarity.band_rows)
            )
        band_keys.append(stretch_keys)
        start_byte, end_byte = words.starts.item, words.ends.item
        units += [
            (
                row_index,
                start_byte(i),
                end_byte(j - 1),
                words.digest(i, j, is_paragraph),
                is_paragraph,
            )
            for is_paragraph, word_ranges in ((True, paragraphs), (False, stretches))
            for i, j in word_ranges
        ]
    row_indices, *columns, is_paragraph = (
        np.array(units, np.uint64).view(np.int64).reshape(-1, 5).T
    )
    offsets = np.append(0, np.cumsum(np.where(is_paragraph, num_bands, 1)))
    band_keys = pa.ListArray.from_arrays(
        offsets, np.concatenate(band_keys).view(np.int64)
    )
    return [batch["document"].take(row_indices), *columns, is_paragraph == 1, band_keys]


def _find_band_collisions(units: DataFrame) -> DataFrame:
    """Return the distinct (band, digest) pairs for bands with more than one digest."""
    banded = units.withColumn("band", explode("bands"))
    has_collision = (F.min("digest") < F.max("digest")).alias("is_mixed")
    colliding_bands = materialize(
        banded.groupBy("band").agg(has_collision).filter("is_mixed").select("band")
    )
    return (
        _join_spans(banded, colliding_bands, "band").select("band", "digest").distinct()
    )


def _join_spans(spans: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Join with salted hot keys, as ``lookup`` grows with corpus size and is a poor fit to broadcast."""
    salt_spec = SaltSpec(find_hot_keys(spans, [join_key]), ["document", "start"])
    return salted_join(spans, lookup, [join_key], salt_spec)


def _with_first_document(
    spans: DataFrame, collisions: DataFrame | None = None
) -> DataFrame:
    """Keep spans whose digest repeats or ``collides``, adding the ``first`` document containing it."""
    occurrences = spans.select("digest", "document")
    if collisions is not None:
        occurrences = occurrences.unionByName(collisions, allowMissingColumns=True)
    digest_stats = occurrences.groupBy("digest").agg(
        F.min("document").alias("first"),
        bool_or(isnull("document")).alias("collides"),
        count("*").alias("sightings"),
    )
    digest_stats = materialize(digest_stats.filter("sightings > 1").drop("sightings"))
    return _join_spans(spans, digest_stats, "digest")


def _texts_to_verify(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the texts where colliding ``paragraphs`` and ``stretches`` first occur, with the spans."""
    span = struct("start", "end", "digest")
    is_paragraph = col("is_paragraph")
    spans_by_doc = materialize(
        candidates.filter("collides AND document = first")
        .groupBy("document")
        .agg(
            collect_set(when(is_paragraph, span)).alias("paragraphs"),
            collect_set(when(~is_paragraph, span)).alias("stretches"),
        )
    )
    flagged = join_document_results(
        docs, spans_by_doc.selectExpr("document", "true AS is_wanted")
    )
    texts = (
        flagged.filter("is_wanted")
        .select("document", "row.text")
        .dropDuplicates(["document"])
    )
    return texts.join(spans_by_doc, "document")


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each candidate paragraph's distinct ``shingles``; ``node`` sorts by first document."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        records = zip(
            iter_utf8_bytes(batch["text"]), batch["paragraphs"].to_pylist(), strict=True
        )
        row_indices, digests, shingle_sets = [], [], []
        for row_index, (text, spans) in enumerate(records):
            # Deduplicate by digest so a paragraph repeated within a document is processed once.
            for digest, span in {span["digest"]: span for span in spans}.items():
                words = Words.of(text[span["start"] : span["end"]])
                row_indices.append(row_index)
                digests.append(digest)
                shingle_sets.append(
                    np.unique(words.shingles(shingle_words)).view(np.int64)
                )
        return [batch["document"].take(row_indices), digests, shingle_sets]

    schema = f"document {DOCUMENT_TYPE}, digest bigint, shingles array<bigint>"
    shingled = map_batches(
        texts.filter("size(paragraphs) > 0").drop("stretches"), shingle_batch, schema
    )
    return shingled.select(
        "digest", struct("document", "digest").alias("node"), "shingles"
    )


def _build_window_spans(texts: DataFrame, window_size: int) -> DataFrame:
    """Return a span and digest for each window of ``window_size`` words in the candidate stretches."""

    def hash_batch(batch: pa.RecordBatch) -> list:
        records = zip(
            iter_utf8_bytes(batch["text"]), batch["stretches"].to_pylist(), strict=True
        )
        spans = [
            _hash_windows(Words.of(text), stretches, window_size)
            for text, stretches in records
        ]
        row_indices = np.repeat(
            np.arange(len(spans)), [doc_spans.shape[1] for doc_spans in spans]
        )
        return [batch["document"].take(row_indices), *np.hstack(spans)]

    return map_batches(
        texts.filter("size(stretches) > 0").drop("paragraphs"), hash_batch, _SPAN_SCHEMA
    )


def _hash_windows(words: Words, stretches: list[dict], window_size: int) -> np.ndarray:
    """Return stacked starts, ends and digests, merging identical overlapping windows into one span."""
    digests = words.shingles(window_size).view(np.int64)
    is_candidate = np.zeros(len(digests), bool)
    first_idx = words.starts.searchsorted([span["start"] for span in stretches])
    last_idx = (
        words.ends.searchsorted([span["end"] for span in stretches]) - window_size + 1
    )
    for first, last in zip(first_idx, last_idx, strict=True):
        is_candidate[first : last + 1] = True
    positions = np.flatnonzero(is_candidate)
    positions = positions[np.argsort(digests[positions], kind="stable")]
    is_boundary = (np.diff(digests[positions]) != 0) | (
        np.diff(positions) >= window_size
    )
    first_idx = positions[np.append(True, is_boundary)]
    last_idx = positions[np.append(is_boundary, True)]
    return np.stack(
        [
            words.starts[first_idx],
            words.ends[last_idx + window_size - 1],
            digests[first_idx],
        ]
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_span = struct(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        doc_id_of(F.min("keeper")).alias("kept_doc_id"),
    )
    return (
        spans.distinct()
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("document", "run")
        .agg(merged_span.alias("span"))
        .groupBy("document")
        .agg(sort_array(collect_list("span")).alias("removed"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_gaps(text_bytes: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("bigint"))
        ends = array_append(spans["start"], length(text_bytes).cast("bigint"))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start),
        )
        return array_join(gaps.cast("array<string>"), "")

    # Wrap the bytes in a single-element array so they are copied once rather than once per gap.
    return transform(array(text.cast("binary")), concat_gaps)[0]
