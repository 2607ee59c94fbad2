"""Test tokenization, Simple-8b encoding and shard files with lossless round trips."""

import itertools
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farefence.llm import jobs, token_shards, tokenizing
from farefence.llm.simple8b import BLOCK_IDS, COUNTS, WIDTHS, PackedIds
from farefence.llm.tokenizing import ID_TYPE, TextEncoder, vocabulary_path
from tests.comparing import collect_rows, run_sql
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text

TEXT_FRAGMENTS = [
    *"aJéÉß×÷İΣ中 .,'\t\n\x0b\x1c\xa0\u0301\u030c1!-$",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map(
    "".join
)
TOKEN_RUNS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 2**32 - 1), st.sampled_from([1, 1, 2, 9, 130, 1024]))
)
hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()


@hypothesis_settings
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    assert list(map(unpack_token_ids, encoder(map(str.encode, texts)))) == list(
        map(ids_of, texts)
    )


def test_token_ids_are_correct_when_word_cache_overflows(monkeypatch, encoder, ids_of):
    monkeypatch.setattr(tokenizing._WordCache, "_SLOT_BITS", 6)
    monkeypatch.setattr(tokenizing._WordCache, "_POOL_IDS", 900)
    tokenizer = tokenizing._CachingTokenizer(encoder.definition)
    for text in (f"{generate_text(n)} {'z' * n}a {'z' * n}b" for n in range(40)):
        assert tokenizer.encode([text.encode()])[0].tolist() == ids_of(text)[:-1]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = vocabulary_path("byte_bpe_50k.json")
    text = "Two  spaces,\n\nand a line."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert unpack_token_ids(*TextEncoder.from_file(path, 7)([text.encode()])) == [
        *expected,
        7,
    ]


@hypothesis_settings
@given(runs=TOKEN_RUNS_STRATEGY, data=st.data())
def test_packed_ids_round_trip_for_any_range(runs, data):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    packed = PackedIds.from_bytes(PackedIds.encode(ids).to_bytes())
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(packed.decode(), ids)
    assert np.array_equal(packed.decode(start, stop), ids[start:stop])


def test_packed_words_match_reference_greedy_encoder():
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [rng.integers(0, 2**bits, 700) for bits in range(13)]
    ).astype(np.uint32)
    packed = PackedIds.encode(ids)
    code_by_id = {
        value: code for code, value in enumerate(packed.ids_by_code[:-1].tolist())
    }
    expected = []
    for block in itertools.batched(
        (code_by_id.get(n, len(code_by_id)) for n in ids.tolist()), BLOCK_IDS
    ):
        while block:
            selector, count, width = next(
                (selector, count, width)
                for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS))
                if count <= len(block) and max(block[:count]) < 2**width
            )
            payload = sum(
                code << slot * width for slot, code in enumerate(block[:count])
            )
            expected.append(selector << 60 | payload)
            block = block[count:]
    assert packed.words.tolist() == expected
    assert len({word >> 60 for word in expected}) > 10
    assert set(packed.escaped_ids) == {
        value for value, n in Counter(ids).items() if n == 1
    }


def test_escapes_ids_when_code_table_is_full():
    ids = np.tile(np.arange(40_000, dtype=np.uint32), 2)
    packed = PackedIds.encode(ids)
    assert len(packed.escaped_ids) and np.array_equal(packed.decode(), ids)


def test_edge_case_rows_round_trip_in_order_across_shards(
    splitting, tmp_path, encoder, ids_of
):
    rows = [
        *EDGE_CASE_ROWS,
        *((n * 37 % 101, generate_text(n, 30)) for n in range(101)),
    ]
    manifest = token_shards.write_token_shards(
        corpus(splitting, rows), str(tmp_path), encoder, 60
    )
    # Simulate a partial file left by a task whose executor was lost.
    Path(tmp_path, "tokens-0000000-000000-lost.s8b").write_bytes(b"S8B")
    stored_rows = (
        token_shards.read_token_shards(splitting, str(tmp_path))
        .orderBy("start")
        .collect()
    )

    assert manifest.count() > 50
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*doc_ids, None, None]
    assert [row.start for row in stored_rows[1:]] == [
        row.start + row.n_tokens for row in stored_rows[:-1]
    ]
    actual = Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in stored_rows)
    assert actual == Counter((doc_id, *ids_of(text)) for doc_id, text in rows)
    with pytest.raises(FileExistsError):
        token_shards.write_token_shards(corpus(splitting, []), str(tmp_path), encoder)


def test_rejects_corrupted_shard(encoder):
    content = bytearray(token_shards.serialize_shard([(1, *encoder([b"some text"]))]))
    content[30] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_shards.parse_shard(bytes(content))


def test_digests_match_reference_on_sample_data(spark, sample_dir, tmp_path, ids_of):
    expected, start = [], 0
    for row in collect_rows(run_sql("FROM documents ORDER BY doc_id", sample_dir)):
        ids = np.array(ids_of(row["text"]), ID_TYPE)
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(jobs.token_shard_digests(spark, sample_dir, str(tmp_path)).collect())
        == expected
    )
    assert sum(path.stat().st_size for path in tmp_path.glob("*.s8b")) < 1.6 * start


def test_empty_table(spark, tmp_path, encoder):
    token_shards.write_token_shards(corpus(spark, []), str(tmp_path), encoder)
    assert token_shards.read_token_shards(spark, str(tmp_path)).collect() == []
