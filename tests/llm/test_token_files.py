"""Tests that token shards round-trip the tokenizer's IDs exactly and in order, using the minimum bit width."""

import io
import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quietdesk.llm import token_encoding, token_shards
from quietdesk.llm.corpus import write_and_checksum_tokens
from quietdesk.llm.token_encoding import TextEncoder
from quietdesk.llm.token_files import read_tokens, write_tokens
from quietdesk.llm.token_shards import (
    DOCUMENT_DTYPE,
    ShardReader,
    ShardWriter,
    bits_per_token,
    pack_ids,
    unpack_ids,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns, words

WHITESPACE = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
]
TEXT_FRAGMENTS = [
    *WHITESPACE,
    "'s",
    "'",
    "é",
    "à",
    "漢",
    "🙂",
    "7",
    "a",
    "the",
    ".",
    "\0" * 23,
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join)


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return TextEncoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


def assert_same_ids(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS | st.none(), min_size=1, max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    assert_same_ids(encoders, texts)


def test_cache_collisions_and_oversized_words_do_not_change_ids(monkeypatch):
    monkeypatch.setattr(token_encoding, "_CACHE_SLOTS", 5)
    encoders = TextEncoder(
        Path(get_tokenizer_path()).read_text(encoding="utf-8")
    ), Tokenizer.from_file(get_tokenizer_path())
    long_words = [
        f"a {'internationalization':=<{length}}{suffix}"
        for length in range(20, 26)
        for suffix in "!?"
    ]
    for text in [" ".join(words(2000, 1, vocabulary=20)), *long_words] * 2:
        assert_same_ids(encoders, [text])


def test_cached_words_are_not_reencoded(monkeypatch):
    encoder = TextEncoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    texts = pa.array(["said twice, word for word"])
    initial_ids, _ = encoder.encode(texts)
    monkeypatch.setattr(encoder, "_ids", pytest.fail)
    assert encoder.encode(texts)[0].tolist() == initial_ids.tolist()


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_compact_and_lossless(bits):
    for count in (0, 1, 8, 61):
        ids = np.random.default_rng(count).integers(0, 2**bits, count, np.uint32)
        packed_int = sum(int(value) << index * bits for index, value in enumerate(ids))
        assert pack_ids(ids, bits) == packed_int.to_bytes(
            (count * bits + 7) // 8, "little"
        )
        assert unpack_ids(pack_ids(ids, bits), bits, count).tolist() == ids.tolist()


def test_uses_minimum_bit_width_for_vocabulary():
    assert [bits_per_token(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack_ids(np.array([8]), 3)


def test_reads_any_range_and_rejects_truncated_shard(monkeypatch):
    monkeypatch.setattr(token_shards, "BLOCK_TOKENS", 7)
    file = io.BytesIO()
    ids = np.arange(40, dtype=np.uint32) * 50
    writer = ShardWriter(file, 11)
    writer.add(ids[:23], np.array([(5, 0, True), (6, 20, True)], DOCUMENT_DTYPE))
    writer.add(ids[23:], np.array([(7, 0, True)], DOCUMENT_DTYPE))
    writer.finish()
    reader = ShardReader(file)
    assert all(
        reader.tokens(a, b).tolist() == ids[a:b].tolist()
        for a in range(41)
        for b in range(a, 41)
    )
    assert reader.document(1).tolist() == [1000, 1050, 1100]
    with pytest.raises(ValueError):
        ShardReader(io.BytesIO(file.getvalue()[:-1]))


def test_documents_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [
        *(
            (number * 37 % 101, " ".join(words(number, number)))
            for number in range(101)
        ),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    output_dir = str(tmp_path / "odd [name] %20")
    manifest = write_tokens(
        docs, output_dir, get_tokenizer_path(), 2, text_bytes_per_shard=60_000
    ).collect()
    actual = sorted(read_tokens(spark, output_dir).collect(), key=lambda row: row.start)

    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = [
        (
            doc_id,
            (*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2),
        )
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda id_: (id_ is None, id_)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert len(manifest) > 8 and {shard.bits for shard in manifest} == {16}
    with pytest.raises(FileExistsError):
        write_tokens(docs, output_dir, get_tokenizer_path(), 2)


def test_checksums_include_eos_token_and_empty_input_returns_no_rows(spark):
    checksums = [
        zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in ([2], [15496, 995, 2])
    ]
    result_df = write_and_checksum_tokens(
        documents(spark, [(8, "Hello world"), (3, None)])
    )
    assert sorted(result_df.collect()) == [
        (3, 0, 1, checksums[0]),
        (8, 1, 3, checksums[1]),
    ]
    assert write_and_checksum_tokens(documents(spark, [])).collect() == []
