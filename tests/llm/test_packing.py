import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starforge.llm import queries
from starforge.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_best_fit,
)
from starforge.llm.tokens import TextEncoder, pack_ids
from tests.llm import plain
from tests.llm.corpora import (
    make_edge_case_corpus,
    documents,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import collect_multiset

FRAGMENTS = [*"aZéÉßİΣ9'.,!<́ \x1c\x0b \n😀", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return TextEncoder(tokenizer_dir / queries.TOKENIZER_FILE, by_word=True)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, text):
    assert encoder.encode(text.encode()) == pack_ids(encode_text(tokenizer, text))


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    with pytest.raises(ValueError):
        TextEncoder(path, by_word=True)
    assert TextEncoder(path).encode(b"a  b") == pack_ids(
        encode_text(Tokenizer.from_file(str(path)), "a  b")
    )


@given(st.lists(st.integers(1, 16), max_size=80))
def test_plan_matches_reference_best_fit_decreasing(lengths):
    sequence_lengths = Counter()
    for step in plan_best_fit(Counter(lengths), 16):
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.sequences
        ):
            assert sequence_lengths[sequence_id] == step.filled
            sequence_lengths[sequence_id] += step.each * step.length
    assert sorted(sequence_lengths.values()) == plain.best_fit_fills(lengths, 16)
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))


def test_plan_stays_small_for_a_trillion_chunks():
    assert (
        len(
            plan_best_fit({length: 10**12 // length for length in range(1, 4097)}, 4096)
        )
        < 50_000
    )


def test_packed_sequences_preserve_all_document_chunks(
    spark, many_partitions, tokenizer, encoder
):
    rows = make_edge_case_corpus()
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*encode_text(tokenizer, text), 1]
        expected.update(
            (doc_id, *token_ids[start : start + 256])
            for start in range(0, len(token_ids), 256)
        )
    chunks = tokenize_and_chunk(
        with_clashing_columns(documents(spark, rows)), encoder, 256
    )

    actual = Counter()
    for row in assemble_sequences(pack_chunks(chunks, 256)).collect():
        assert len(row.ids) <= 256
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        ):
            actual[(doc_id, *row.ids[start:end])] += 1
    assert actual == expected


def test_empty_input_produces_no_sequences(spark, encoder):
    assert (
        pack_chunks(tokenize_and_chunk(documents(spark, []), encoder)).collect() == []
    )


def test_query_matches_single_node_best_fit_packing(spark, small_dir, tokenizer):
    expected = Counter()
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        token_ids = [*encode_text(tokenizer, text), 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected[
                doc_id, chunk_index, start, len(chunk), zlib.crc32(pack_ids(chunk))
            ] += 1
    packed = queries.best_fit_packing(spark, small_dir)

    assert collect_multiset(packed.drop("sequence_id", "offset")) == expected
    sequence_lengths = defaultdict(int)
    for row in packed.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths.values()) == plain.best_fit_fills(
        [row[3] for row in expected], 4096
    )
