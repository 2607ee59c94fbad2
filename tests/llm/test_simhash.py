"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import itertools
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from farefence.llm import jobs, simhash
from farefence.sources.literals import create_literal_df
from tests.comparing import collect_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    find_components,
    corpus,
    replace_words,
    generate_text,
)


def compute_reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        f"{xxh64_intdigest(' '.join(words[n : n + 3]).encode(), 42):064b}"
        for n in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = itertools.combinations(sorted(set(fingerprints)), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@pytest.mark.parametrize(
    "text", [text for _, text in EDGE_CASE_ROWS[:6]] + ["a B", "a b c D", "a " * 9]
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(
        (text or "").encode()
    ) % 2**64 == compute_reference_fingerprint(text)


@pytest.mark.parametrize(("distance", "crowded"), [(1, 256), (2, 256), (2, 2), (3, 2)])
def test_finds_all_similar_pairs_even_in_oversized_buckets(spark, distance, crowded):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(150):
            flipped_bits = rng.sample(
                [0, 1, 5, 9, 17, 30, 31, 32, 33, 47, 62, 63], rng.randint(0, 5)
            )
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint bigint")
    pairs_df = simhash.find_similar_fingerprints(fingerprints_df, distance, crowded)
    assert sorted(pairs_df.collect()) == find_pairs_within_distance(
        fingerprints, distance
    )


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    docs = collect_rows(run_sql("FROM documents ORDER BY doc_id DESC", sample_dir))
    fingerprints = {
        row["doc_id"]: compute_reference_fingerprint(row["text"]) for row in docs
    }
    min_doc_ids = {value: doc_id for doc_id, value in fingerprints.items()}
    roots = find_components(
        fingerprints,
        (
            (min_doc_ids[a], min_doc_ids[b])
            for a, b in find_pairs_within_distance(min_doc_ids, 2)
        ),
    )
    expected = [
        (n, f"{value:016x}", roots[min_doc_ids[value]])
        for n, value in sorted(fingerprints.items())
    ]
    assert (
        sorted(row[:3] for row in jobs.simhash_groups(spark, sample_dir).collect())
        == expected
    )


def test_keeps_exactly_one_row_per_group(either):
    text = generate_text("family", 4000)
    duplicates = [
        (None, text),
        (2, replace_words(text, 7)),
        *((n, text.upper()) for n in range(3, 90)),
    ]
    docs = corpus(either, [*EDGE_CASE_ROWS, *duplicates])
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [2, 9001, 9004, 9005, 9006, 9007, 9007, None, -4]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(corpus(spark, [])).collect() == []
