"""Text tokenization using a Hugging Face ``tokenizers`` file.

Byte-level BPE never merges across word boundaries, and words repeat often. Texts are therefore split into words,
each Python worker encodes only the words missing from its cache, and the token ids are gathered in bulk. The result
is identical to encoding each text whole, which is the fallback for all other tokenizer types.
"""

import json
import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pricewatch.llm.corpus import (
    Batches,
    split_by_weight,
    map_text_batches,
    to_utf8_bytes,
)

END_ID = 0

_MEMO_BYTES = 48 << 20
_TOKENIZE_BATCH_BYTES = 1 << 22
_CALL_BYTES = 1 << 10
# Byte class flags. Shifting a flag right by two bits per byte of distance gives the delimiter class that can
# end a word after it: whitespace (_GAP) or punctuation (_PAUSE).
_GAP = 1
_PAUSE = 2
_PRINTABLE = 4
_LETTER = 8
_TWO_BYTE_LEAD = 16
_BYTE_KINDS = bytes(
    _LETTER * (chr(byte) in ascii_letters)
    | _PRINTABLE * (0x21 <= byte <= 0x7E)
    | _TWO_BYTE_LEAD * (0xC3 <= byte <= 0xDF)
    | _GAP * (byte in b" \n")
    | _PAUSE * (byte in b",.;:!?")
    for byte in range(256)
)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def map_encoded(
    rows: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    tokenizer_file: str,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize rows from ``corpus.texts`` and apply ``func`` to the ``(doc_id, ids)`` batches in input order.

    ``ids`` holds the tokens of the full text followed by ``end_id``. Executors do not need the tokenizer file.
    """
    # Workers keep broadcast values across tasks, so the encoder and its word cache are reused as well.
    broadcast_state = rows.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode_batches(batches: Batches) -> Batches:
        state = broadcast_state.value
        for batch in batches:
            if "encoder" not in state:
                state["encoder"] = Encoder(state["definition"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": state["encoder"].encode(to_utf8_bytes(batch["text"])),
                }
            )

    return map_text_batches(
        rows,
        lambda batches: func(encode_batches(batches)),
        schema,
        _TOKENIZE_BATCH_BYTES,
    )


def with_id_bytes(batches: Batches) -> Batches:
    """Pack each ``ids`` list as little-endian int32 bytes, which Spark handles as a single binary value."""
    for batch in batches:
        ids = batch["ids"]
        packed_ids = _to_binary_array(
            ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy() * 4
        )
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids", packed_ids)


class Encoder:
    """Text encoder that caches token ids per word, up to a fixed size in bytes."""

    def __init__(self, definition: str, end_id: int = END_ID):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._memo: list[tuple[pa.BinaryArray, pa.ListArray]] = []

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        if not self._by_word:
            return pa.array(
                [[*self._call(text), self._end_id] for text in texts],
                pa.list_(pa.int32()),
            )
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _word_ends(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        starts = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        ids_with_eos = np.insert(ids.values.to_numpy(), starts[1:], self._end_id)
        return pa.ListArray.from_arrays(
            starts + np.arange(len(starts), dtype=np.int32), ids_with_eos
        )

    def _ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for distinct words, encoding only cache misses."""
        hit_indices = []
        hit_ids = []
        is_miss = np.ones(len(words), bool)
        if self._memo:
            matches = (
                pc.index_in(
                    pa.chunked_array([cached for cached, _ in self._memo]), words
                )
                .fill_null(-1)
                .to_numpy()
            )
            for (_, ids), word_idx in zip(
                self._memo,
                np.split(matches, np.cumsum([len(ids) for _, ids in self._memo])),
            ):
                hits = np.flatnonzero(word_idx >= 0)
                hit_indices.append(word_idx[hits])
                hit_ids.append(ids.take(hits))
                is_miss[word_idx[hits]] = False
        new_words = words.filter(is_miss)
        new_ids = self._encode_words(new_words)
        if (
            sum(cached.nbytes + ids.nbytes for cached, ids in self._memo)
            + new_words.nbytes
            < _MEMO_BYTES
        ):
            self._memo.append((new_words, new_ids))
        return pa.concat_arrays([*hit_ids, new_ids]).take(
            np.argsort(np.concatenate([*hit_indices, np.flatnonzero(is_miss)]))
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words in chunks, concatenating them only where the tokenizer is guaranteed to split them again."""
        lengths = pc.binary_length(words).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = words.buffers()[2].to_pybytes()[: offsets[-1]]
        is_chunk_boundary = ~_word_ends(data)[offsets]
        is_chunk_boundary[
            [start for start, _ in split_by_weight(lengths, _CALL_BYTES)]
        ] = True
        encoded_chunks = (
            self._call(data[start:end])
            for start, end in pairwise(offsets[is_chunk_boundary].tolist())
        )
        ids = np.concatenate(
            [
                np.zeros(0, np.int32),
                *(np.array(chunk, np.int32) for chunk in encoded_chunks),
            ]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right"), ids
        )

    def _call(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids


def _splits_at_words(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE whose tokens never cross a ``_word_ends`` boundary."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    return (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("BPE", "ByteLevel", True)
        and not (definition["normalizer"] or pre_tokenizer.get("add_prefix_space"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        and all(
            token["content"].isascii()
            and not _word_ends(token["content"].encode()).any()
            for token in added_tokens
        )
    )


def _word_ends(data: bytes) -> np.ndarray:
    """Return a word boundary mask over all byte offsets, including the end offset.

    A boundary is a space or newline after a visible character, or punctuation after a letter.
    """
    byte_classes = np.frombuffer(
        b"".join([b"\0\0", data, b"\0"]).translate(_BYTE_KINDS), np.uint8
    )
    delimiter_mask = byte_classes[:-2] >> 2
    delimiter_mask &= _PRINTABLE
    delimiter_mask |= byte_classes[1:-1]
    delimiter_mask >>= 2
    delimiter_mask &= _GAP | _PAUSE
    delimiter_mask &= byte_classes[2:]
    return delimiter_mask != 0


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
