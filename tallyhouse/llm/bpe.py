"""BPE encoding and decoding using a byte-level tokenizer file from the ``tokenizers`` library.

Each task splits its texts on spaces and deduplicates the chunks. The file's own normalizer and
pre-tokenizer split the chunks into words, so Unicode handling matches the vocabulary. Merges are
then applied to all words at once using a single pair occurrence index. No shuffle is required.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.arrays import (
    to_code_points,
    split_by_weight,
    dictionary_encode,
    to_list_array,
    map_text_batches,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from tallyhouse.llm.pair_index import BOUNDARY, Merges, PairIndex

# Bytes of a partition covered by one pair index. A task needs about ten times this much memory.
BATCH_BYTES = 12 * 2**20

_IDS = pa.list_(pa.int32())
_TOKEN_IDS_TYPE = pa.struct({"ids": _IDS, "decoded": pa.string()})
_CHUNKS_PER_STEP = 20_000
_CHUNKS_PER_OUTPUT = 200_000
_IDS_PER_OUTPUT = 500_000

# A space starts a new chunk unless the next byte could begin another whitespace character.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Fast path: most chunks are a single Latin-1 word with an optional trailing full stop or comma.
_LATIN1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_LATIN1_CHUNK = re.compile(f" [{_LATIN1_LETTERS}]+[.,]?")

# Byte-level vocabularies map printable bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_BY_SYMBOL = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)
_FIRST_SPECIAL_SYMBOL = max(_BYTE_BY_SYMBOL) + 1


class BpeTokenizer:
    """BPE tokenizer that matches ``tokenizers`` output, with no special tokens added or skipped.

    The pre-tokenizer must start a new word at a single space, as standard byte-level ones do.
    Special tokens that appear literally in the text are encoded as their IDs.

    The methods are column expressions, so they are unaffected by duplicate rows, empty tables or
    other column names. Null or empty text encodes to an empty array, and long text is never
    truncated. Overlapping occurrences of the same pair are merged left to right.
    """

    def __init__(self, config: dict) -> None:
        _validate_tokenizer(config)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = Merges(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._front_end = json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {**model, "vocab": {}, "merges": []},
            }
        )
        self._plain_spelling = _plain_spelling(self._word_splitter())

        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first_pattern = "|".join(
            map(re.escape, sorted(special_ids, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({longest_first_pattern or '(?!)'})")
        self._special_symbols = {
            token: chr(symbol)
            for symbol, token in enumerate(special_ids, _FIRST_SPECIAL_SYMBOL)
        }
        # Maps each symbol to its (word-internal, end-of-word) token IDs.
        self._symbol_ids = np.full(
            (_FIRST_SPECIAL_SYMBOL + len(special_ids), 2), BOUNDARY, np.int32
        )
        for symbol in _BYTE_BY_SYMBOL:
            self._symbol_ids[symbol] = (
                vocabulary[chr(symbol)],
                vocabulary[chr(symbol) + suffix],
            )
        for token, symbol in self._special_symbols.items():
            self._symbol_ids[ord(symbol)] = special_ids[token]

        self._joins_bytes = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._joins_bytes else str.encode
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in (vocabulary | special_ids).items()
        }
        self._tokens = pa.array(
            [tokens[token_id] for token_id in range(len(tokens))], pa.binary()
        )

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> "BpeTokenizer":
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def encode(self, text: ColumnOrName, batch_bytes: int = BATCH_BYTES) -> Column:
        """Encode a text column as arrays of token IDs."""
        return map_text_batches(text, self.encode_batch, _IDS, batch_bytes)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token IDs, skipping null or unknown IDs. A null array gives an empty string."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start, stop in split_by_weight(
                    pc.list_value_length(batch).to_numpy(), _IDS_PER_OUTPUT
                ):
                    yield self.decode_batch(batch[start:stop])

        valid_ids = F.filter(
            ids, lambda token_id: token_id.between(0, len(self._tokens) - 1)
        )
        return F.arrow_udf(decode_batches, "string")(F.coalesce(valid_ids, F.array()))

    def round_trip(self, text: ColumnOrName, batch_bytes: int = BATCH_BYTES) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.StringArray) -> Iterator[pa.Array]:
            for ids in self.encode_batch(texts):
                yield pa.StructArray.from_arrays(
                    [ids, self.decode_batch(ids)], type=_TOKEN_IDS_TYPE
                )

        return map_text_batches(text, encode_and_decode, _TOKEN_IDS_TYPE, batch_bytes)

    def encode_batch(self, texts: pa.StringArray) -> Iterator[pa.ListArray]:
        """Yield the token IDs of ``texts`` in smaller output batches."""
        chunks, chunk_index, text_offsets = _pretokenize(texts)
        chunk_token_ids = self._encode_chunks(chunks)
        for start, stop in split_by_weight(np.diff(text_offsets), _CHUNKS_PER_OUTPUT):
            offsets = text_offsets[start : stop + 1]
            ids = chunk_token_ids.take(chunk_index[offsets[0] : offsets[-1]])
            lengths = pc.list_value_length(ids).to_numpy()
            yield to_list_array(
                ids.flatten(), lengths_to_offsets(lengths)[offsets - offsets[0]]
            )

    def decode_batch(self, ids: pa.ListArray) -> pa.StringArray:
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        tokens = to_list_array(self._tokens.take(ids.flatten()), offsets)
        if not self._joins_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        parts = [np.full(1, BOUNDARY, np.int32)]
        lengths = []
        for start in range(0, len(chunks), _CHUNKS_PER_STEP):
            symbol_strings = self._spelled(
                chunks[start : start + _CHUNKS_PER_STEP].to_pylist()
            )
            code_points = to_code_points("".join(symbol_strings))
            is_word_end = np.roll(code_points == ord(" "), -1)
            parts.append(self._symbol_ids[code_points, is_word_end.view(np.uint8)])
            lengths += map(len, symbol_strings)
        symbols = np.concatenate(parts)
        PairIndex(symbols, self._merges).merge_all()
        is_token = symbols[1:] >= 0
        return to_list_array(
            symbols[1:][is_token],
            lengths_to_offsets(is_token)[lengths_to_offsets(lengths)],
        )

    def _spelled(self, chunks: list[str]) -> list[str]:
        """Convert each chunk to byte-level symbols, with a space after every word."""
        split_words = self._word_splitter()
        special_symbols = self._special_symbols
        symbol_strings = []
        for chunk in chunks:
            if self._plain_spelling and _LATIN1_CHUNK.fullmatch(chunk):
                symbol_strings.append(chunk.translate(self._plain_spelling) + " ")
                continue
            words = []
            for part in self._special_pattern.split(chunk):
                words += (
                    [special_symbols[part]]
                    if part in special_symbols
                    else split_words(part)
                )
            symbol_strings.append(" ".join(words) + " ")
        return symbol_strings

    def _word_splitter(self) -> Callable[[str], list[str]]:
        tokenizer = tokenizers.Tokenizer.from_str(self._front_end)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


def _plain_spelling(split_words: Callable[[str], list[str]]) -> dict[int, str] | None:
    """Return the Latin-1 fast-path translation table, or None if it differs from ``split_words``."""
    table = {ord(char): "".join(split_words(char)) for char in f" {_LATIN1_LETTERS}"}
    table |= {ord(char): " " + "".join(split_words(char)) for char in ".,"}
    samples = [
        f" {_LATIN1_LETTERS}{_LATIN1_LETTERS[::-1]}{suffix}"
        for suffix in ("", ".", ",")
    ]
    is_equivalent = all(
        sample.translate(table) == " ".join(split_words(sample)) for sample in samples
    )
    return table if is_equivalent else None


def _pretokenize(
    texts: pa.StringArray,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Split texts into dictionary-encoded chunks.

    Returns the distinct chunks, each chunk's dictionary index, and each text's chunk offset.
    """
    data, offsets = unpack_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BE_WHITESPACE[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks, chunk_index = dictionary_encode(pack_binary(data, boundaries))
    return chunks.view(pa.string()), chunk_index, np.searchsorted(boundaries, offsets)


def _token_to_bytes(token: str) -> bytes:
    if all(ord(symbol) in _BYTE_BY_SYMBOL for symbol in token):
        return token.translate(_BYTE_BY_SYMBOL).encode("latin-1")
    return token.encode()


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a pre-tokenizer that isn't byte-level": last_pre_tokenizer.get("type")
        != "ByteLevel",
        "add_prefix_space": last_pre_tokenizer.get("add_prefix_space"),
        "this decoder": config["decoder"] and config["decoder"]["type"] != "ByteLevel",
        "added tokens that depend on their context": any(
            " " in token["content"] or any(map(token.get, unsupported_flags))
            for token in config["added_tokens"]
        ),
        **{option: model.get(option) for option in unsupported_options},
    }
    if unsupported := [feature for feature, is_used in checks.items() if is_used]:
        raise ValueError(
            f"the tokenizer uses what isn't supported: {', '.join(unsupported)}"
        )
