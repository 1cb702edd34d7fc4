"""Tests for encoding, packing and storing token IDs.

Expected IDs come from running the tokenizer libraries on unsplit texts.
"""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from meterloom.llm import byte_bpe, packing, queries, token_orc, tokenizing
from meterloom.llm.tokenizing import JsonTokenizer, read_vocabulary
from tests.comparison import assert_rows, get_query_plan, collect_rows
from tests.llm.corpus import documents, build_edge_case_rows, generate_text

TRICKY_TEXTS = st.lists(
    st.text(" \n\t\r'sdAb1é́  \u0085　\x1c.!😀Σ", max_size=25), max_size=6
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.parse_ranks(read_vocabulary("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def codec(ranks):
    return byte_bpe.ByteBpe(ranks)


def make_tiktoken_encoder(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def make_tokenizers_encoder(name):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    offsets, ids = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "ranks"])
def test_word_splitting_preserves_token_ids(name, ranks, codec):
    encoder = codec if name == "ranks" else JsonTokenizer(read_vocabulary(name))
    reference_encode = (
        make_tiktoken_encoder(ranks)
        if name == "ranks"
        else make_tokenizers_encoder(name)
    )
    assert encoder.cuts_words

    @given(TRICKY_TEXTS)
    @settings(max_examples=300, deadline=None, database=None)
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == list(map(reference_encode, texts))

    assert_matches_reference()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_simple_words_are_concatenated_without_changing_token_ids(name):
    encoder = JsonTokenizer(read_vocabulary(name))
    reference_encode = make_tokenizers_encoder(name)
    rng = random.Random(0)
    alphabet = [*map(chr, [*range(33, 127), *range(192, 256)]), "'s"]
    words = [
        " " + "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(5000)
    ]
    words[7:7] = fallback_words = [" ", "bare", "\nline", " e\u0301", " two words", ""]
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    assert encoder.encode_each(words) == list(map(reference_encode, words))
    tokenizer_spy.encode_batch_fast.assert_called_once_with(
        fallback_words, add_special_tokens=False
    )


def test_cache_eviction_preserves_token_ids(ranks, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    encoder = byte_bpe.ByteBpe(ranks)
    reference_encode = make_tiktoken_encoder(ranks)
    for text in (generate_text(seed, 300) for seed in range(5)):
        assert encode_texts(encoder, [text]) == [reference_encode(text)]


def test_context_dependent_tokenizer_disables_word_splitting():
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = JsonTokenizer(tokenizer.to_str().encode())
    text = "two\nlines of text"
    assert not encoder.cuts_words
    assert encode_texts(encoder, [text]) == [tokenizer.encode(text).ids]


def test_special_tokens_are_matched_only_when_enabled():
    definition = read_vocabulary("byte_bpe_50k.json")
    assert 50256 not in encode_texts(JsonTokenizer(definition), ["a <|endoftext|>"])[0]
    assert (
        50256
        in encode_texts(
            JsonTokenizer(definition, match_special=True), ["a <|endoftext|>"]
        )[0]
    )


def test_serialized_model_scores_pieces_by_rank(ranks):
    model = SentencePieceProcessor(model_proto=byte_bpe.serialize_model(ranks))
    assert model.unk_id() == len(ranks)
    assert [model.get_score(rank) for rank in (0, 300, 50_255)] == [0, -300, -50_255]


def test_handles_rank_gaps_and_tokens_unreachable_by_merges():
    sparse_ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 300,
        b"xyz": 301,
    }
    codec = byte_bpe.ByteBpe(sparse_ranks, r"\S+|\s")
    texts = ["aaaaa xyz xyzz"]
    assert encode_texts(codec, texts) == list(
        map(make_tiktoken_encoder(sparse_ranks, r"\S+|\s"), texts)
    )
    with pytest.raises(IndexError):
        codec.decode(np.array([0, 1]), np.array([280]))
    with pytest.raises(ValueError):
        byte_bpe.serialize_model({b"a": 0})


def test_document_encoding_matches_tiktoken_and_round_trips(
    spark, small_tasks, ranks, codec
):
    rows = build_edge_case_rows()
    reference_encode = make_tiktoken_encoder(ranks)
    encoded_df = byte_bpe.encode_documents(documents(spark, rows), codec)
    assert_rows(
        encoded_df,
        [
            (
                i,
                len(reference_encode(text)),
                serialize_token_ids(reference_encode(text)),
            )
            for i, text in rows
        ],
    )
    decoded_df = byte_bpe.decode_documents(encoded_df, codec)
    assert_rows(decoded_df, [(i, (text or "").encode()) for i, text in rows])


def compute_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    return sorted(loads)


@given(st.lists(st.integers(1, 20), max_size=120))
@settings(deadline=None, database=None)
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    loads = Counter()
    for slots in packing.plan_slots(Counter(lengths), 20):
        for piece_index in range(slots.pieces):
            sequence_id, slot_index = divmod(piece_index, slots.per_sequence)
            sequence_id += slots.first_sequence
            assert loads[sequence_id] == slots.first_offset + slot_index * slots.length
            loads[sequence_id] += slots.length
    assert sorted(loads.values()) == compute_best_fit_loads(lengths, 20)


def test_plan_size_is_bounded_for_large_counts():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**12) for length in range(1, 1025)}
    assert len(packing.plan_slots(histogram, 1024)) < 10_000


def test_packed_sequences_contain_each_token_once_without_gaps(spark, small_tasks):
    rows = build_edge_case_rows()
    reference_encode = make_tokenizers_encoder("byte_bpe_50k.json")
    tokenizer = JsonTokenizer(read_vocabulary("byte_bpe_50k.json"))
    pieces = packing.tokenize_into_pieces(
        documents(spark, rows), tokenizer, end_id=2, capacity=64
    )
    assigned_df = packing.assign_slots(
        pieces.withColumns({"offset": F.lit(7), "rank": F.lit(7)}), 64
    )
    actual = assigned_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_encode(text), 2]
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected[
                doc_id, piece, start, end - start, serialize_token_ids(ids[start:end])
            ] += 1
    assert Counter(tuple(row[:5]) for row in actual) == expected

    sequences = defaultdict(bytes)
    for row in sorted(actual, key=lambda row: row.offset):
        assert len(sequences[row.sequence_id]) == 4 * row.offset
        sequences[row.sequence_id] += row.ids
    loads = sorted(len(ids) // 4 for ids in sequences.values())
    assert loads == compute_best_fit_loads([row.length for row in actual], 64)
    assert (
        dict(
            collect_rows(
                packing.build_sequences(assigned_df).select("sequence_id", "ids")
            )
        )
        == sequences
    )


def test_only_skewed_lengths_are_salted(spark, small_tasks, monkeypatch):
    monkeypatch.setattr(packing, "_TOKENS_PER_SALT", 40)
    histogram = {8: 1000, 3: 500}
    assert packing.salts_by_length(histogram) == {8: 200}
    pieces = spark.range(1500).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id < 500, 3, 8) length"
    )
    assignments = collect_rows(
        packing.assign_slots(pieces, 8).select("doc_id", "sequence_id", "offset")
    )
    assert sorted(doc_id for doc_id, *_ in assignments) == list(range(1500))
    expected_slots = [(seq_id, 0) for seq_id in range(1250)] + [
        (seq_id, 3) for seq_id in range(1000, 1250)
    ]
    assert sorted(row[1:] for row in assignments) == sorted(expected_slots)


def test_orc_round_trip_preserves_token_ids_and_order(spark, small_tasks, tmp_path):
    rows = build_edge_case_rows()
    reference_encode = make_tokenizers_encoder("word_bpe_49k.json")
    tokenizer = JsonTokenizer(read_vocabulary("word_bpe_49k.json"))
    token_orc.write_tokens(documents(spark, rows), tokenizer, 1, str(tmp_path))

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids = [[*reference_encode(text), 1] for _, text in rows]
    start_offsets = accumulate(map(len, ids), initial=0)
    expected = list(
        zip((doc_id for doc_id, _ in rows), start_offsets, map(len, ids), ids)
    )
    stored_df = token_orc.read_tokens(spark, str(tmp_path))
    assert_rows(stored_df, expected)
    checksums = [
        (*row[:3], zlib.crc32(serialize_token_ids(row[3]))) for row in expected
    ]
    assert_rows(token_orc.checksum_ids(stored_df), checksums)

    files = sorted(Path(tmp_path, "tokens").glob("*.orc"))
    assert len(files) > 1
    assert [
        row for file in files for row in orc.read_table(file)["ids"].to_pylist()
    ] == ids


def test_orc_stripes_are_indexed_and_run_length_encoded(spark, tmp_path):
    docs = spark.range(0, 8000, 2).selectExpr("id AS doc_id", "md5(hex(id)) AS text")
    layout = token_orc.OrcLayout(stripe_bytes=1 << 14, index_stride=1000)
    tokenizer = JsonTokenizer(read_vocabulary("word_bpe_49k.json"))
    token_orc.write_tokens(docs, tokenizer, 1, str(tmp_path), layout)

    apache, (file,) = spark._jvm.org.apache, Path(tmp_path, "tokens").glob("*.orc")
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(file)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert len(reader.getStripes()) > 1
    assert all(part in footer for part in ("ROW_INDEX", "BLOOM_FILTER", "DIRECT_V2"))

    filtered_df = token_orc.read_tokens(spark, str(tmp_path), [4, 5, 7000])
    assert "In(doc_id" in get_query_plan(filtered_df)
    assert_rows(filtered_df.select("doc_id"), [(4,), (7000,)])


def test_sample_packing_efficiency_exceeds_99_percent(spark, sample_dir):
    pieces = queries.best_fit_packing(spark, sample_dir)
    num_tokens, num_sequences = pieces.agg(
        F.sum("length"), F.count_distinct("sequence_id")
    ).first()
    assert num_tokens / (1024 * num_sequences) > 0.99
