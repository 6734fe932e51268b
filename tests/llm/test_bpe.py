import json
import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from almoner.llm import queries
from almoner.llm.bpe import (
    DEFAULT_FILE,
    BytePairTokenizer,
    decode_tokens,
    encode_texts,
    round_trip,
)
from almoner.llm.merge_tree import EMPTY_SLOT, MergeRules, merge_many, merge_one
from tests.llm.corpora import (
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows

FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|end",
        "'s",
        "'LL",
        "the",
        "é",
        "e\u0301",
        "漢",
        "😀",
        "²",
        "42",
        "!!",
    ),
    *(" ", "  ", "\n", "\x00", "\x1c", "\x85", "\xa0"),
]


@pytest.fixture(scope="module")
def path() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@pytest.fixture(scope="module")
def tokenizer(path):
    return BytePairTokenizer.from_file(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def reference_bpe_merge(symbols: list[int], rules: MergeRules) -> list[int]:
    ranks = rules.ranks
    while candidates := [
        (ranks[p], pos) for pos, p in enumerate(pairwise(symbols)) if p in ranks
    ]:
        rank, pos = min(candidates)
        symbols = [*symbols[:pos], rules.yields[rank], *symbols[pos + 2 :]]
    return symbols


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), unique=True, max_size=20),
    st.lists(st.lists(st.integers(0, 2), max_size=15), min_size=1, max_size=6),
)
def test_single_and_batch_merge_pick_leftmost_lowest_rank_pair(pairs, pieces):
    rules = MergeRules(
        {pair: n for n, pair in enumerate(pairs)}, [2 + n % 4 for n in range(20)]
    )
    expected = [reference_bpe_merge(piece, rules) for piece in pieces]
    assert [merge_one(piece, rules) for piece in pieces] == expected
    merged = merge_many(
        np.array([piece + [EMPTY_SLOT] * (16 - len(piece)) for piece in pieces]), rules
    )
    assert [row[row != EMPTY_SLOT].tolist() for row in merged] == expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_edge_case_encoding_matches_tokenizers_library(tokenizer, library, texts):
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


def test_pretokenization_matches_tokenizers_library_across_code_points(
    tokenizer, library
):
    characters = [
        chr(code_point) for code_point in [*range(0xD800), *range(0xE000, 0x34000)]
    ]
    texts = ["".join(f"{c}'s1{c}0 \n{c}" for c in characters[n::8]) for n in range(8)]
    expected = [
        encoding.ids
        for encoding in library.encode_batch_fast(texts, add_special_tokens=False)
    ]
    assert [a == b for a, b in zip(tokenizer.encode(texts).to_pylist(), expected)] == [
        True
    ] * 8


def test_encodes_very_long_pieces(tokenizer, library):
    texts = ["a" * 100_001, " " * 5000, "thequickbrownfox" * 3000, "x" * 127, "é" * 64]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(texts).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_300)))
def test_decoding_arbitrary_ids_matches_tokenizers_library(tokenizer, library, ids):
    [decoded] = tokenizer.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert decoded == library.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer_config(path):
    config = json.loads(path.read_text("utf-8")) | {"normalizer": {"type": "Lowercase"}}
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(config)


def test_sample_corpus_matches_tokenizers_library(spark, sample_data, library):
    folder, expected = str(sample_data / "sf0.01"), []
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, folder), "doc_id", "text"
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.document_tokens(spark, folder)) == expected


def test_handles_edge_case_rows(spark, tokenizer):
    rows = make_edge_case_rows()
    docs_df = with_clashing_columns(make_documents(spark, rows))
    two_step_df = decode_tokens(encode_texts(docs_df, tokenizer), tokenizer)
    for result_df in (round_trip(docs_df, tokenizer), two_step_df):
        actual = collect_sorted_rows(
            result_df, "decoded = coalesce(text, '')", "size[1]"
        )
        assert actual == [(True, "size")] * len(rows)
    token_ids_df = make_df(
        spark, "token_ids array<int>", [(None,), ([None, -1, 64, 99_999],)]
    )
    assert collect_sorted_rows(decode_tokens(token_ids_df, tokenizer), "decoded") == [
        ("",),
        ("a",),
    ]


def test_handles_empty_input(spark, tokenizer):
    assert round_trip(make_numbered_documents(spark, []), tokenizer).isEmpty()
