import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketspark.llm import bpe, queries
from marketspark.llm.merges import Merges
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    generate_edge_case_docs,
    create_docs_df,
    sha256,
)
from tests.support import assert_rows, get_executed_plan

FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "d",
    " ",
    "\n",
    "\xa0",
    " ",
    "1",
    "!",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=6))
def test_batch_encoding_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        reference_token_ids(tokenizer, text) for text in texts
    ]
    assert vocabulary.decode(encoded) == texts


def test_encodes_long_words_and_special_token_split_across_rows(vocabulary, tokenizer):
    long_word = "".join(random.Random(0).choices("abcdeé", k=50_000))
    texts = [
        long_word,
        "a" * 10_001,
        "=" * 777,
        " " * 300 + "x",
        "7" * 257,
        "<|endof",
        "text|>",
    ]
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(20))
def test_rejects_exactly_the_invalid_proposals_for_random_merges(seed):
    rng = random.Random(seed)
    symbols = [97, 98]
    pairs = []
    while len(pairs) < 12:
        if (pair := (rng.choice(symbols), rng.choice(symbols))) not in pairs:
            symbols.append(256 + len(pairs))
            pairs.append(pair)

    def apply_merges(word):
        word = list(word)
        while matches := [
            (pairs.index(p), i) for i, p in enumerate(pairwise(word)) if p in pairs
        ]:
            rank, position = min(matches)
            word[position : position + 2] = [256 + rank]
        return word

    words = [bytes(rng.choices(b"ab", k=rng.randint(1, 12))) for _ in range(200)]
    data = np.frombuffer(b"".join(words), np.uint8)
    offsets = np.cumsum([0, *map(len, words)])
    merges = Merges(pairs)
    expected = [apply_merges(word) for word in words]
    proposal = merges.propose(data, offsets)
    proposed_ids = [list(ids[ids >= 0]) for ids in np.split(proposal, offsets[1:-1])]
    invalid_indices = [
        index for index, ids in enumerate(proposed_ids) if ids != expected[index]
    ]
    assert list(merges.refuted(proposal, offsets)) == invalid_indices
    encoded, token_offsets = merges.encode(data, offsets)
    assert [list(word) for word in np.split(encoded, token_offsets[1:-1])] == expected


def test_edge_case_docs_round_trip_without_shuffle(spark, vocabulary, tokenizer):
    docs = generate_edge_case_docs()
    result_df = bpe.decode(
        bpe.encode(create_docs_df(spark, docs), vocabulary), vocabulary
    )
    expected = [
        (doc_id, reference_token_ids(tokenizer, text), text or "")
        for doc_id, text in docs
    ]
    assert_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)
    assert_extra_columns_preserved(result_df)
    assert "Exchange" not in get_executed_plan(result_df)


def test_decode_tolerates_invalid_ids_and_truncated_characters(
    spark, vocabulary, tokenizer
):
    truncated_ids = reference_token_ids(tokenizer, "😀")[:1]
    rows = [(None,), ([],), ([64, None, -1, 10**6, 65],), (truncated_ids,)]
    decoded_df = bpe.decode(
        create_docs_df(spark, rows, "token_ids array<int>"), vocabulary
    )
    assert_rows(
        decoded_df.select("decoded"),
        [("",), ("",), ("ab",), (tokenizer.decode(truncated_ids),)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(queries.encode_and_decode(create_docs_df(spark, [])), [])


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(queries.resolve_vocabulary_path("word_bpe_49k.json"))


def test_round_trip_query_matches_reference_on_sample(
    spark, sample_dir, sample_docs, tokenizer
):
    def build_expected_row(doc_id, text):
        ids = reference_token_ids(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded)

    assert_rows(
        queries.bpe_round_trip(spark, sample_dir),
        [build_expected_row(*row) for row in sample_docs],
    )
