"""Identify languages with one unigram model per language over a fixed subword vocabulary.

A word's probability is marginalized over all its segmentations into pieces rather than taken from
a single one. Piece probabilities are fitted to that marginal likelihood by expectation
maximization (EM), where each iteration is a Spark aggregation over word counts. Prediction is a
single pass with no shuffle and scores each distinct word once per batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, make_valid_utf8, pmod, xxhash64

from farefence.llm.piece_lattice import Lattice, Vocabulary
from farefence.llm.tasks import map_batches
from farefence.sources.literals import create_literal_df
from farefence.sources.workspace import materialize, scratch_scope

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 3000
MAX_LANGUAGES = 500

# Smoothing weights for interpolating the per-language, pooled and uniform distributions.
_OWN_SHARE = 0.99
_POOLED_SHARE = 0.009
_UNIFORM_SHARE = 0.001
# Byte budgets for up to _AT_LANGUAGES languages, scaled down beyond that to bound task memory.
_BATCH_BYTES = 20 * 2**20
_LATTICE_BYTES = 2**16
_AT_LANGUAGES = 16


@dataclass(frozen=True)
class LanguageModel:
    """Unigram log probabilities of shape (pieces, languages) and per-language log priors."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def scaled(self, size: int) -> int:
        """Scale down a byte budget if the model has more than ``_AT_LANGUAGES`` languages."""
        return size * _AT_LANGUAGES // max(len(self.languages), _AT_LANGUAGES)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        text_idx, word_idx, words = split_words(texts)
        scores = np.zeros((len(self.languages), len(words)), np.float32)
        for chunk, lattice in _iter_lattices(self, words):
            scores[:, chunk] = lattice.log_likelihoods(self.log_probabilities).T
        joint = np.stack(
            [np.bincount(text_idx, s[word_idx], len(texts)) for s in scores], axis=1
        )
        joint = joint + self.log_priors
        posterior = 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        )
        predictions = np.array(self.languages)[joint.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def fit_languages(
    labeled_docs: DataFrame,
    vocabulary: Vocabulary,
    sample_documents: int = SAMPLE_DOCUMENTS,
    num_iterations: int = 3,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows where either is null.

    Languages with more than ``sample_documents`` rows are downsampled to about that many whole
    documents using a hash of ``doc_id`` and ``text``. Priors use the counts before sampling. The
    model is a dense piece-by-language matrix, so at most ``MAX_LANGUAGES`` languages are allowed.
    """
    spark = labeled_docs.sparkSession
    valid_docs = labeled_docs.select("doc_id", "lang", "text").dropna(
        subset=["lang", "text"]
    )
    doc_counts = dict(
        valid_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"Expected at most {MAX_LANGUAGES} different values of lang")
    uniform = np.full(
        (len(vocabulary.pieces), len(doc_counts)), -np.log(len(vocabulary.pieces))
    )
    model = LanguageModel(
        vocabulary, list(doc_counts), np.log(list(doc_counts.values())), uniform
    )
    if not doc_counts:
        return model

    language_rows = [
        (lang, index, count) for index, (lang, count) in enumerate(doc_counts.items())
    ]
    languages = create_literal_df(
        spark, language_rows, "lang string, language bigint, size bigint"
    )
    sample = (
        valid_docs.join(broadcast(languages), "lang")
        .filter(pmod(xxhash64("doc_id", "text"), "size") < sample_documents)
        .select("language", make_valid_utf8("text").alias("text"))
    )
    with scratch_scope(spark):
        counts = map_batches(
            sample, _count_words, "language bigint, word string, count bigint"
        )
        words = materialize(
            counts.groupBy("language", "word").agg(F.sum("count").alias("count"))
        )
        for _ in range(num_iterations):
            model = replace(
                model,
                log_probabilities=_smoothed_log_probs(
                    _expected_piece_counts(words, model)
                ),
            )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score`` for each row.

    The full text is scored, ignoring non-letters. Null texts and texts without letters get ``und``
    with score 0, as does every text if the model has no languages. Ties are broken by language
    name. Duplicate rows and rows with a null ID are scored normally. Empty input returns an empty
    result, and other columns are ignored.
    """
    return map_batches(
        docs.select("doc_id", make_valid_utf8("text").alias("text")),
        lambda batch: [batch["doc_id"], *model.predict(batch["text"])],
        "doc_id bigint, lang_pred string, score double",
        model.scaled(_BATCH_BYTES),
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into normalized, dictionary-encoded words.

    Returns each occurrence's text index, its dictionary index, and the dictionary of distinct
    words. Words are lowercased and reduced to their runs of letters, each prefixed with a space.
    """
    tokens = pc.ascii_split_whitespace(texts)
    raw_words = tokens.flatten().dictionary_encode()
    prefixed = pc.binary_join_element_wise("", pc.utf8_lower(raw_words.dictionary), " ")
    letters = pc.replace_substring_regex(prefixed, r"[^\p{L}\p{M}]+", " ")
    normalized = pc.ascii_rtrim_whitespace(letters).dictionary_encode()
    word_idx = normalized.indices.to_numpy()[raw_words.indices.to_numpy()]
    return tokens.value_parent_indices().to_numpy(), word_idx, normalized.dictionary


def _iter_lattices(
    model: LanguageModel, words: pa.Array
) -> Iterator[tuple[slice, Lattice]]:
    """Split ``words`` into size-bounded chunks and yield each chunk's slice and lattice."""
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    chunk_ids = np.cumsum(lengths) // model.scaled(_LATTICE_BYTES)
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(words)]
    for chunk in map(slice, bounds, bounds[1:]):
        content = b"".join(
            words[chunk].cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        yield chunk, Lattice(
            model.vocabulary, np.frombuffer(content, np.uint8), lengths[chunk]
        )


def _count_words(batch: pa.RecordBatch) -> list:
    text_idx, word_idx, words = split_words(batch["text"])
    languages = batch["language"].to_numpy()[text_idx]
    pair_keys, counts = np.unique(languages * len(words) + word_idx, return_counts=True)
    return [pair_keys // len(words), words.take(pair_keys % len(words)), counts]


def _expected_piece_counts(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute expected piece counts per language over all word segmentations (the E-step)."""
    log_probs = model.log_probabilities

    def e_step(batch: pa.RecordBatch) -> list[np.ndarray]:
        languages = batch["language"].to_numpy()
        counts = batch["count"].to_numpy()
        sums = np.zeros(log_probs.shape)
        for chunk, lattice in _iter_lattices(model, batch["word"]):
            idx = lattice.pieces, languages[chunk][lattice.words]
            np.add.at(
                sums,
                idx,
                lattice.posteriors(log_probs[idx]) * counts[chunk][lattice.words],
            )
        return [*sums.nonzero(), sums[sums > 0]]

    partial_counts = map_batches(
        words, e_step, "piece bigint, language bigint, uses double"
    )
    totals = (
        partial_counts.groupBy("piece", "language")
        .agg(F.round(F.sum("uses"), 6))
        .toArrow()
    )
    pieces, languages, counts = (column.to_numpy() for column in totals.columns)
    piece_counts = np.zeros(log_probs.shape)
    piece_counts[pieces, languages] = counts
    return piece_counts


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    per_language = counts / np.maximum(counts.sum(axis=0), 1)
    pooled = per_language.mean(axis=1, keepdims=True)
    return np.log(
        _OWN_SHARE * per_language
        + _POOLED_SHARE * pooled
        + _UNIFORM_SHARE / len(counts)
    )
