"""Encode and decode documents with a byte-level BPE vocabulary.

Neither operation shuffles. Each batch is pre-tokenized into words, and its distinct words are
encoded speculatively and then verified (see ``merges``). The vocabulary is serialized with the
tasks, so its file is only needed on the driver.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketspark.llm.arrays import (
    binary_array,
    to_byte_buffers,
    list_array,
    lengths_to_offsets,
)
from marketspark.llm.frames import Columns, valid_text, with_arrow_columns
from marketspark.llm.merges import N_BYTES, Merges
from marketspark.llm.pre_tokens import word_offsets

# Bytes that represent themselves in a vocabulary file. The rest map to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a JSON file in the ``tokenizers`` library format.

    Files that use a normalizer, a different pre-tokenizer or end-of-word markers are rejected.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        model = config["model"]
        added_tokens = config["added_tokens"]
        non_printable = [
            byte for byte in range(N_BYTES) if byte not in _PRINTABLE_BYTES
        ]
        symbols = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        symbols |= {chr(N_BYTES + i): byte for i, byte in enumerate(non_printable)}
        merge_pairs = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in symbols or right not in symbols or left + right in symbols:
                raise ValueError(
                    f"in {path}, each merge must make a new token from earlier ones"
                )
            merge_pairs.append((symbols[left], symbols[right]))
            symbols[left + right] = len(symbols)

        self.merges = Merges(merge_pairs)
        self.special_ids = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        ids = [model["vocab"][token] for token in sorted(symbols, key=symbols.get)]
        self._ids = np.array(ids, np.int32)
        id_to_bytes = dict(zip(ids, self.merges.spellings))
        id_to_bytes |= {token_id: token for token, token_id in self.special_ids.items()}
        self.size = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(texts)
        word_bounds = word_offsets(data, offsets, self.special_ids)
        words = binary_array(data, word_bounds).dictionary_encode()
        symbols, symbol_offsets = self.merges.encode(*to_byte_buffers(words.dictionary))
        encodings = list_array(self._ids[symbols], symbol_offsets)
        for special_token, token_id in self.special_ids.items():
            if (index := words.dictionary.index(special_token).as_py()) >= 0:
                replacement = pa.array([[token_id]], encodings.type)
                encodings = pa.concat_arrays(
                    [encodings[:index], replacement, encodings[index + 1 :]]
                )
        encoded = encodings.take(words.indices)
        return list_array(
            encoded.values, encoded.offsets.take(np.searchsorted(word_bounds, offsets))
        )

    def decode(self, token_ids: pa.Array) -> list[str]:
        ids = token_ids.flatten().fill_null(self.size).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        data, offsets = to_byte_buffers(self._spellings.take(lookup_ids))
        row_offsets = lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        texts = binary_array(data, offsets[row_offsets]).to_pylist()
        return [text.decode(errors="replace") for text in texts]


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add the ``token_ids`` of each full text, matching the ``tokenizers`` library's output.

    No special tokens are added, but any that appear in the text are encoded as such. Null or empty
    text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently,
    including duplicates, and only ``text`` is read. A task needs up to 35 times the size of its
    longest text in memory, and more if that text contains a word that is megabytes long.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        return [tokenizer.encode(texts)]

    return with_arrow_columns(
        docs, encode_batch, [valid_text()], "token_ids array<int>"
    )


def decode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """

    def decode_batch(token_ids: pa.Array) -> Columns:
        return [tokenizer.decode(token_ids)]

    return with_arrow_columns(docs, decode_batch, [col("token_ids")], "decoded string")


def round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""

    def round_trip_batch(texts: pa.Array) -> Columns:
        token_ids = tokenizer.encode(texts)
        return token_ids, tokenizer.decode(token_ids)

    return with_arrow_columns(
        docs, round_trip_batch, [valid_text()], "token_ids array<int>, decoded string"
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, model_options))
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    )
