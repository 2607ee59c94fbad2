"""Test paragraph and passage deduplication against a brute-force reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from farefence.llm import minhash, paragraph_dedup
from farefence.llm.minhash import Similarity, Words
from farefence.llm.paragraph_clusters import cluster_paragraphs
from farefence.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    find_components,
    corpus,
    replace_words,
    generate_text,
)

PARAGRAPH = generate_text("paragraph", 49)
PASSAGE = generate_text("passage", 50)
ROWS = [
    (1, f"{generate_text(1, 30)}\n{PARAGRAPH}"),
    # Replacing one middle word gives a shingle Jaccard similarity of 40/50, exactly the threshold.
    (2, f"{replace_words(PARAGRAPH, 20)}\n{generate_text(2, 30)}"),
    # Document 3 matches only the paragraph in document 2; document 4 has no near-duplicate.
    (3, replace_words(PARAGRAPH, 20, 35).upper()),
    (4, replace_words(PARAGRAPH, 6, 12, 42)),
    (5, f"é5 {PASSAGE} end5"),
    (
        6,
        f"{generate_text(6, 200)} ü6 {PASSAGE.replace(' ', chr(10), 3)} end6 {generate_text(-6, 40)}",
    ),
    (7, f"start7 {PASSAGE.rpartition(' ')[0]} {generate_text(7, 200)}"),
    (0, f"start0 {PASSAGE.partition(' ')[2]} {generate_text(0, 200)}"),
    (8, "All rights reserved.\n" + generate_text(8, 60)),
    (9, "All rights reserved.\n" + generate_text(9, 60)),
    (10, f"{generate_text(10, 60)}\n{generate_text(10, 60)}"),
    (11, f"{generate_text(11, 90)} {'la di ' * 100}"),
    (12, f"{generate_text(12, 90)} {'di la ' * 300}{generate_text(13, 20)}"),
    (None, generate_text("twice")),
    *(
        (n, f"{generate_text(n, n - 19)} s{n} {generate_text('shared', 70)} e{n}")
        for n in range(20, 70)
    ),
    *EDGE_CASE_ROWS,
]


def get_ngrams(words: list[str], length: int) -> list[tuple]:
    return [tuple(words[n : n + length]) for n in range(len(words) - length + 1)]


def get_expected_deduplicated_words(rows) -> dict[tuple, list[str]]:
    docs = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    removed, shingles, first_rank_by_window = set(), {}, {}
    for rank, (_, text) in enumerate(docs):
        lines, offset = [line.split() for line in (text or "").lower().split("\n")], 0
        for line in lines:
            if len(line) >= 25:
                shingles[rank, offset, offset + len(line)] = set(get_ngrams(line, 5))
            offset += len(line)
        for offset, window in enumerate(get_ngrams(sum(lines, []), 50)):
            if first_rank_by_window.setdefault(window, rank) < rank:
                removed |= {(rank, n) for n in range(offset, offset + 50)}
    pairs = itertools.combinations(shingles.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
    for (rank, start, stop), root in find_components(shingles, edges).items():
        removed |= {(rank, n) for n in range(start, stop) if root[0] < rank}
    return {
        row: [
            word
            for n, word in enumerate((row[1] or "").split())
            if (rank, n) not in removed
        ]
        for rank, row in enumerate(docs)
    }


@pytest.fixture(scope="module")
def cleaned(splitting):
    return paragraph_dedup.remove_duplicate_spans(corpus(splitting, ROWS)).collect()


def test_matches_brute_force(cleaned):
    assert Counter(result.row[:2] for result in cleaned) == Counter(ROWS)
    assert {
        r.row[:2]: (r.text or "").split() for r in cleaned
    } == get_expected_deduplicated_words(ROWS)


def test_removes_only_duplicates_and_records_source_document(cleaned):
    by_id = {result.row.doc_id: result for result in cleaned}
    source_ids = {n: [span.kept_doc_id for span in by_id[n].removed] for n in range(13)}
    assert {n: ids for n, ids in source_ids.items() if ids} == {
        2: [1],
        3: [1],
        6: [5],
        12: [11],
    }
    assert by_id[6].text == f"{generate_text(6, 200)} ü6  end6 {generate_text(-6, 40)}"
    assert all(
        result.text == result.row.text for result in cleaned if not result.removed
    )


def test_paragraph_repeated_within_document_is_verified_once(spark):
    repeated_text = "\n".join([PARAGRAPH] * 20_000)
    deduplicated_df = paragraph_dedup.deduplicate_text(
        corpus(spark, [(1, repeated_text), (2, replace_words(PARAGRAPH, 0))])
    )
    assert deduplicated_df.select("doc_id", "text").collect() == [(1, repeated_text)]


def test_empty_table(spark):
    docs = corpus(spark, [])
    deduplicated_df = paragraph_dedup.deduplicate_text(docs)
    assert deduplicated_df.columns == docs.columns and deduplicated_df.collect() == []


def test_oversized_bucket_preserves_edges_across_blocks(spark):
    chain = [list(range(n, n + 10)) for n in range(12)]
    near_duplicates = [[*range(100, 120), 200 + n] for n in range(20)]
    unrelated = [[100, 101, *range(1000 * n, 1000 * n + 9)] for n in range(1, 9)]
    shingle_sets = [*chain, *near_duplicates, *unrelated]
    bucket_members = [(0, n) for n in range(len(shingle_sets))]
    clusters_df = cluster_paragraphs(
        create_literal_df(spark, bucket_members, "band bigint, digest bigint"),
        create_literal_df(
            spark,
            [(n, n, shingles) for n, shingles in enumerate(shingle_sets)],
            "digest bigint, node bigint, shingles array<bigint>",
        ),
        threshold=0.8,
        block_paragraphs=4,
    )
    assert dict(clusters_df.collect()) == {n: 0 if n < 12 else 12 for n in range(32)}


def test_lsh_bands_reach_target_recall():
    def get_band_keys(text: str) -> np.ndarray:
        return minhash.band_keys(
            Words.of(text.encode()).shingles(5), Similarity().bands, 4
        )

    texts = [generate_text(n, 49) for n in range(3000)]
    assert (
        np.mean(
            [
                (get_band_keys(text) == get_band_keys(replace_words(text, 20))).any()
                for text in texts
            ]
        )
        > 0.997
    )
    assert (
        len({key for text in texts for key in get_band_keys(text)})
        == len(texts) * Similarity().bands
    )


def test_identical_windows_share_key_regardless_of_context():
    rng = random.Random(0)
    for n in range(200):
        window = generate_text(n, 50)
        _, (key,) = minhash.stretches(Words.of(window.encode()), 50)
        padded_text = f"{generate_text(-n, rng.randrange(80))} {window} {generate_text(n + 0.5, rng.randrange(80))}"
        assert key in minhash.stretches(Words.of(padded_text.encode()), 50)[1]
