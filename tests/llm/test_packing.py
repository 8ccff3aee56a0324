from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows
from tillwright.llm import recipe
from tillwright.llm.hilbert import hilbert_keys
from tillwright.llm.packing import assemble_sequences, pack_documents
from tillwright.llm.tokenizing import Encoder

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
FRAGMENTS += ["'s", "'", "a", "the", "é", "語", "😀", "7", "!", ".", ",", "Z", "\r"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(recipe.packing().tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<"])).map("".join)
        | st.text(),
        min_size=1,
    )
)
@example(["ends in a blank line\n\n", "next"])
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
    ] == expected


@pytest.mark.parametrize("remembered_bytes", [0, 300])
def test_reencodes_words_when_cache_limit_is_exceeded(tokenizer, remembered_bytes):
    encoder = Encoder(tokenizer.to_str(), remembered_bytes)
    for text in [
        generate_text(20, 1),
        generate_text(200, 2),
        "",
        generate_text(200, 2),
        generate_text(200, 1),
    ]:
        (ids,) = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = Tokenizer.from_file(
        str(Path(recipe.packing().tokenizer_file).with_name("word_bpe_49k.json"))
    )
    (ids,) = Encoder(word_tokenizer.to_str()).encode(pa.array(["Two  Words"]))
    assert (
        ids.tolist()
        == word_tokenizer.encode("Two  Words", add_special_tokens=False).ids
    )


def test_packing_round_trips_document_token_ids(spark, tokenizer):
    rows = [*make_edge_case_rows(), *[(n, generate_text(n * 7, n)) for n in range(120)]]
    segments_df = pack_documents(
        documents(spark, rows), replace(recipe.packing(), sequence_length=256)
    )
    segments = segments_df.orderBy("sequence_id", "offset").collect()

    stream, unpacked = [], []
    for segment in segments:
        assert (
            divmod(len(stream), 256) == (segment.sequence_id, segment.offset)
            and segment.offset + segment.length <= 256
        )
        stream += np.frombuffer(segment.ids, "<u4").tolist()
        if segment.start + segment.length == segment.doc_tokens:
            unpacked.append((segment.doc_id, *stream[-segment.doc_tokens :]))
    expected = [
        (row[0], *tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1)
        for row in rows
    ]
    assert Counter(unpacked) == Counter(expected) and len(stream) == sum(
        len(ids) - 1 for ids in expected
    )
    assert [segment.curve_key for segment in segments] == sorted(
        segment.curve_key for segment in segments
    )

    sequences = (
        assemble_sequences(segments_df, 256, pad_id=0).orderBy("sequence_id").collect()
    )
    assert [token for row in sequences for token in row.input_ids] == stream + [0] * (
        -len(stream) % 256
    )


def test_power_of_two_length_needs_no_padding(spark):
    segments_df = pack_documents(
        documents(spark, [(1, "a b c")]), replace(recipe.packing(), end_id=70_000)
    )
    assert assemble_sequences(segments_df, 2048, pad_id=0).first().input_ids == [
        64,
        275,
        269,
        70_000,
    ]


def test_clusters_documents_by_topic_regardless_of_partitioning(spark):
    topics = [
        "river boat fish water",
        "court judge law trial",
        "piano song note chord",
        "bread oven flour salt",
    ]
    rng = np.random.default_rng(0)
    docs = documents(
        spark,
        [(n, " ".join(rng.choice(topics[n % 4].split(), 200))) for n in range(200)],
    )
    segments_df = pack_documents(docs, recipe.packing())
    assert (
        len(
            list(
                groupby(
                    row.doc_id % 4
                    for row in segments_df.orderBy("sequence_id", "offset").collect()
                )
            )
        )
        <= 16
    )
    assert_same_rows(segments_df, pack_documents(docs.repartition(5), recipe.packing()))


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), recipe.packing()).collect() == []
