"""Byte-level BPE encoding and decoding, using the vocabulary from a ``tokenizer.json`` file.

Each batch of texts is pre-tokenized into pieces, and `merge_tree` applies the BPE merges once per
distinct piece.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.columns import text_or_empty, with_struct_fields
from almoner.llm.merge_tree import EMPTY_SLOT, MergeRules, merge_many, merge_one
from almoner.llm.workers import (
    CHUNK_BYTES,
    make_batch_udf,
    lengths_to_offsets,
    chunk_texts,
    slice_by_size,
)

DEFAULT_FILE = "byte_bpe_50k.json"
# Split pattern of the byte-level pre-tokenizer. Merges never cross piece boundaries.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"
# Pieces shorter than this many bytes are merged in vectorized batches of _SYMBOLS_PER_BATCH symbols.
_LONG_PIECE_THRESHOLD = 128
_SYMBOLS_PER_BATCH = 2**16
_CHUNK_BYTES = 2 * CHUNK_BYTES


class BytePairTokenizer:
    """A byte-level BPE tokenizer built from the contents of a ``tokenizer.json`` file."""

    def __init__(self, description: dict):
        _check_supported(description)
        vocabulary = description["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            m.split(" ") if isinstance(m, str) else m
            for m in description["model"]["merges"]
        ]
        self._rules = MergeRules(
            {
                (vocabulary[a], vocabulary[b]): rank
                for rank, (a, b) in enumerate(merges)
            },
            [vocabulary[a + b] for a, b in merges],
        )
        self._byte_ids = np.array([vocabulary[character] for character in alphabet])
        self._added = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        escaped_tokens = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")

        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {id_: content.encode() for content, id_ in self._added.items()}
        for token, id_ in vocabulary.items():
            if id_ not in id_to_bytes:
                id_to_bytes[id_] = bytes(char_to_byte[character] for character in token)
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> "BytePairTokenizer":
        """Load a tokenizer from a local file, by default `DEFAULT_FILE` in ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        return cls(json.loads(path.read_text("utf-8")))

    def encode(self, texts: list[str]) -> pa.ListArray:
        pretokenized = pa.array(
            map(self._pieces, texts), pa.list_(pa.binary()), size=len(texts)
        )
        pieces = pretokenized.values.dictionary_encode()
        tokens = self._merged(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(pretokenized.offsets), tokens.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes), b""
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _pieces(self, text: str) -> list[str]:
        pieces, pretokenize = [], _build_pretokenizer()
        for part in self._added_pattern.split(text):
            pieces += [part] if part in self._added else pretokenize(part)
        return pieces

    def _merged(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Apply the BPE merges and return the token ids of each piece."""
        lengths = pc.binary_length(pieces).to_numpy()
        is_added = pc.is_in(pieces, pa.array(list(self._added), pa.binary()))
        is_unbatched = is_added.to_numpy(zero_copy_only=False) | (
            lengths >= _LONG_PIECE_THRESHOLD
        )
        widths = np.where(is_unbatched, 0, 2 ** np.frexp(lengths)[1])

        indices = [np.flatnonzero(is_unbatched)]
        unbatched_ids = map(self._merged_alone, pieces.take(indices[0]).to_pylist())
        merged = [pa.array(list(unbatched_ids), pa.list_(pa.int32()))]
        for width in np.unique(widths[~is_unbatched]):
            bucket_indices = np.flatnonzero(widths == width)
            for batch in slice_by_size(widths[bucket_indices], _SYMBOLS_PER_BATCH):
                indices.append(bucket_indices[batch])
                merged.append(
                    self._merged_together(pieces.take(bucket_indices[batch]), width)
                )
        return pa.concat_arrays(merged).take(np.argsort(np.concatenate(indices)))

    def _merged_alone(self, piece: bytes) -> list[int]:
        if (added_id := self._added.get(piece.decode())) is not None:
            return [added_id]
        return merge_one(self._symbols(piece).tolist(), self._rules)

    def _merged_together(self, pieces: pa.BinaryArray, width: int) -> pa.ListArray:
        symbols = np.full((len(pieces), width), EMPTY_SLOT)
        input_mask = np.arange(width) < pc.binary_length(pieces).to_numpy()[:, None]
        symbols[input_mask] = self._symbols(
            b"".join(pieces.to_numpy(zero_copy_only=False))
        )
        symbols = merge_many(symbols, self._rules)
        token_mask = symbols != EMPTY_SLOT
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_mask.sum(axis=1)),
            symbols[token_mask].astype(np.int32),
        )

    def _symbols(self, text: bytes) -> np.ndarray:
        return self._byte_ids[np.frombuffer(text, np.uint8)]


def encode_texts(docs_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column. Null or empty text gives an empty array.

    No special tokens are added, and there is no truncation or padding. A special token that appears
    literally in the text maps to its id. Each row is encoded independently, regardless of its id.
    """
    return _apply_tokenizer(
        docs_df, tokenizer, _encode, text_or_empty(), "token_ids array<int>"
    )


def decode_tokens(df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    Null arrays count as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return _apply_tokenizer(
        df, tokenizer, _decode, F.col("token_ids"), "decoded string"
    )


def round_trip(docs_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Encode and decode in one pass, equivalent to `encode_texts` followed by `decode_tokens`."""
    schema = "token_ids array<int>, decoded string"
    return _apply_tokenizer(
        docs_df, tokenizer, _encode_and_decode, text_or_empty(), schema
    )


def _apply_tokenizer(
    df: DataFrame,
    tokenizer: BytePairTokenizer,
    batch_fn,
    input_col: Column,
    schema: str,
) -> DataFrame:
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    udf = make_batch_udf(
        df.sparkSession,
        lambda batch: batch_fn(broadcast_tokenizer.value, batch),
        schema,
    )
    return with_struct_fields(df, udf(input_col))


def _encode(tokenizer: BytePairTokenizer, texts: pa.Array) -> Iterator[pa.StructArray]:
    for chunk in chunk_texts(texts, _CHUNK_BYTES):
        yield pa.StructArray.from_arrays([tokenizer.encode(chunk)], ["token_ids"])


def _decode(
    tokenizer: BytePairTokenizer, id_lists: pa.ListArray
) -> Iterator[pa.StructArray]:
    for chunk in slice_by_size(
        pc.list_value_length(id_lists).fill_null(0).to_numpy(), CHUNK_BYTES
    ):
        yield pa.StructArray.from_arrays(
            [tokenizer.decode(id_lists[chunk])], ["decoded"]
        )


def _encode_and_decode(
    tokenizer: BytePairTokenizer, texts: pa.Array
) -> Iterator[pa.StructArray]:
    for chunk in chunk_texts(texts, _CHUNK_BYTES):
        ids = tokenizer.encode(chunk)
        yield pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["token_ids", "decoded"]
        )


@cache
def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a pre-tokenizer whose letter and number classes match the ``tokenizers`` library's.

    Arrow uses the same Unicode version as ``tokenizers``. The ``regex`` module may use a newer one,
    in which case the newer code points are excluded from its character classes. That pattern is
    slower, so it is only used for texts that may contain one of them.
    """
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alnum = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    new_code_points = [
        ord(char)
        for char in alnum.filter(pc.invert(pc.utf8_is_alnum(alnum))).to_pylist()
    ]
    fast_pattern = regex.compile(
        _PRETOKENIZE_PATTERN.format(letter=r"\p{L}", number=r"\p{N}")
    )
    if not new_code_points:
        return fast_pattern.findall
    runs = np.split(new_code_points, np.flatnonzero(np.diff(new_code_points) > 1) + 1)
    excluded_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    letter, number = (rf"[\p{{{category}}}--[{excluded_ranges}]]" for category in "LN")
    strict_pattern = regex.compile(
        _PRETOKENIZE_PATTERN.format(letter=letter, number=number), regex.VERSION1
    )
    new_char_range = regex.compile(
        f"[{chr(new_code_points[0])}-{chr(new_code_points[-1])}]"
    )
    return lambda text: (
        strict_pattern if new_char_range.search(text) else fast_pattern
    ).findall(text)


def _byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to the next unused one from U+0100."""
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(b if chr(b).isprintable() and b != 0x20 else next(substitutes))
        for b in range(0x100)
    ]


def _check_supported(description: dict) -> None:
    model = description["model"]
    pretokenizer = description["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or description["normalizer"]
        or pretokenizer["add_prefix_space"]
        or not pretokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(option)
            for token in description["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
