"""Tokenize documents and split their token ids into chunks."""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, islice
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from macrolake.llm.batches import (
    Batches,
    coalesce_batches,
    map_batches,
    slice_by_text_size,
)
from macrolake.llm.corpus import select_texts

ID_BYTES = 4

# Each distinct word is encoded once per text slice of this size.
_SLICE_BYTES = 32 << 20
# Other steps run in small batches to limit the copies of a slice that a task holds in memory.
_BYTES_PER_BATCH = 1 << 16
_WORDS_PER_BATCH = 256
_ROWS_PER_BATCH = 256

# Latin, Greek and Cyrillic characters classified as letters in every Unicode version.
_PLAIN_WORD_PATTERN = " ?[A-Za-zÀ-ÖØ-öø-ȟΑ-ΡΣ-ώЀ-ҁ]+"
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
# Includes the UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
_BEGINS_WORD = _IS_LETTER | np.isin(np.arange(256), range(0xC3, 0xE0))
_ENDS_WORD = np.isin(np.arange(256), list(b" \n.,:;!?"))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str | Path, max_tokens: int, end_id: int
) -> DataFrame:
    """Return one row per chunk: `doc_id`, `piece` (zero-based), `start`, `length` and `token_ids`.

    Each text is encoded without adding special tokens, then `end_id` is appended; null text is
    treated as empty. Documents longer than `max_tokens` are split into chunks of that size, and
    the first chunk may be shorter. `token_ids` holds little-endian unsigned 32-bit integers.
    Duplicate rows each produce their own chunks. Only the driver needs the tokenizer's JSON file.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = (
        WordEncoder
        if _supports_word_encoding(json.loads(tokenizer_json))
        else TextEncoder
    )
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_batches(batches: Batches):
        encode = None
        for batch in slice_by_text_size(
            coalesce_batches(batches, _SLICE_BYTES), _SLICE_BYTES
        ):
            encode = encode or encoder_cls(broadcast_json.value).encode
            encoded_docs = zip(batch["doc_id"].to_pylist(), encode(batch["text"]))
            rows = chain.from_iterable(
                _chunk_token_ids(doc_id, ids + end_bytes, max_tokens)
                for doc_id, ids in encoded_docs
            )
            while columns := list(zip(*islice(rows, _ROWS_PER_BATCH))):
                yield columns

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_batches(select_texts(docs), tokenize_batches, schema)


def _chunk_token_ids(doc_id: int, ids: bytes, max_tokens: int) -> Iterator[tuple]:
    ends = range(len(ids) // ID_BYTES, 0, -max_tokens)[::-1]
    for chunk_index, end in enumerate(ends):
        start = max(end - max_tokens, 0)
        yield doc_id, chunk_index, start, end - start, ids[
            start * ID_BYTES : end * ID_BYTES
        ]


def _supports_word_encoding(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE, whose words can be encoded independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(re.fullmatch(r"<[\w|/]+>", token["content"]) for token in added_tokens)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )


class TextEncoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [
            _encode_parts(self._tokenizer, [text.as_py()]).tobytes() for text in texts
        ]


class WordEncoder(TextEncoder):
    """Produces the same ids as `TextEncoder` several times faster by encoding distinct words once.

    Pre-tokenization dominates the tokenizer's runtime, so plain words go directly to the BPE model.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._bare = Tokenizer(self._tokenizer.model)
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        letters = (
            chr(code)
            for code in range(0x500)
            if re.fullmatch(_PLAIN_WORD_PATTERN, chr(code))
        )
        self._spelling = {
            ord(char): pre_tokenize(char)[0][0] for char in (" ", *letters)
        }
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> list[bytes]:
        words, word_offsets = _split_into_words(texts)
        words = words.dictionary_encode()
        word_token_ids = self._encode_words(words.dictionary)
        encoded = []
        for start in range(0, len(texts), _ROWS_PER_BATCH):
            batch_offsets = word_offsets[start : start + _ROWS_PER_BATCH + 1]
            ids = word_token_ids.take(
                words.indices[batch_offsets[0] : batch_offsets[-1]]
            )
            ends = np.frombuffer(ids.buffers()[1], np.int32)[
                batch_offsets - batch_offsets[0]
            ]
            encoded += _split_at_offsets(
                ids.buffers()[2], ends, pa.binary()
            ).to_pylist()
        return encoded

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then map the token ids back to each word by byte offset."""
        is_plain = pc.match_substring_regex(words, f"^{_PLAIN_WORD_PATTERN}$")
        order = pc.sort_indices(is_plain).to_numpy()
        words = words.take(order)
        id_batches = [np.zeros(0, "<u4")]
        other_words = words[: is_plain.false_count]
        plain_words = words[is_plain.false_count :]
        for start in range(0, len(other_words), _WORDS_PER_BATCH):
            id_batches.append(
                _encode_parts(
                    self._tokenizer,
                    other_words.slice(start, _WORDS_PER_BATCH).to_pylist(),
                )
            )
        for start in range(0, len(plain_words), _WORDS_PER_BATCH):
            joined = ",".join(plain_words.slice(start, _WORDS_PER_BATCH).to_pylist())
            id_batches.append(
                _encode_parts(self._bare, joined.translate(self._spelling).split(","))
            )
        ids = np.concatenate(id_batches)
        word_ends = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        return _split_at_offsets(pa.py_buffer(ids), ID_BYTES * ends, pa.binary()).take(
            np.argsort(order)
        )


def _encode_parts(tokenizer: Tokenizer, parts: list[str]) -> np.ndarray:
    """Encode each part independently and return the concatenated token ids."""
    encodings = tokenizer.encode_batch_fast(
        [parts], is_pretokenized=True, add_special_tokens=False
    )
    return np.array(encodings[0].ids, "<u4")


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe token boundaries; return the parts and each text's first part index.

    No token can cross the boundary after a word's last letter or before its leading space.
    """
    texts = pa.concat_arrays([texts.cast(pa.string())])
    text_offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), _BYTES_PER_BATCH):
        batch = data[start : start + _BYTES_PER_BATCH + 1]
        batch_mask = is_boundary[start : start + len(batch)]
        batch_mask[1:] |= _IS_LETTER.take(batch[:-1]) & _ENDS_WORD.take(batch[1:])
        batch_mask[:-1] |= (batch[:-1] == ord(" ")) & _BEGINS_WORD.take(batch[1:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _split_at_offsets(
        texts.buffers()[2], boundaries, pa.string()
    ), np.searchsorted(boundaries, text_offsets)


def _split_at_offsets(
    data: pa.Buffer, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Return a zero-copy array of the slices of `data` between consecutive offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, data]
    )
