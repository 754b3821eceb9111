"""SentencePiece tokenization with byte offsets into the original text for every token.

Text is first normalized in this module using the model's precompiled character map, which records the source offset
of each normalized byte. The SentencePiece library then only segments the normalized text. Token lengths give offsets
in the normalized text, and the recorded alignment maps them back to the original.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from showtide.functions.arrays import list_lengths
from showtide.llm.batches import rebatch_by_size, lengths_to_offsets, slice_by_size
from showtide.llm.character_map import SPACE_SYMBOL, CharacterMap, Normalizer
from showtide.llm.documents import sanitize_text

_BYTES_PER_BATCH = 1 << 19
_BYTES_PER_CALL = 1 << 12
_WORD_START_PATTERN = re.compile(b"(?<!%s)%s" % (SPACE_SYMBOL, SPACE_SYMBOL))

# Protobuf field numbers and enum values of the .model file format.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _BLANK_IS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADDS_BLANK = 3
_SQUEEZES_BLANKS = 4
_ESCAPES_BLANKS = 5
_BPE, _USER_DEFINED, _BYTE = 2, 4, 6
_NO_NORMALIZER = bytes(
    [_NORMALIZER << 3 | 2, 4, _ADDS_BLANK << 3, 0, _SQUEEZES_BLANKS << 3, 0]
)


def encode(
    docs: DataFrame,
    model_path: str,
    begin: bool = False,
    end: bool = True,
    verify: bool = False,
) -> DataFrame:
    """Tokenize each row into `(doc_id, ids, begins, ends)`: SentencePiece token ids and their UTF-8 byte spans.

    `begin` and `end` add the BOS and EOS tokens, with empty spans. When several tokens come from one source character,
    the last gets its span. `verify` decodes the ids in the same pass and adds the result as `decoded`. Null or empty
    text yields only the requested BOS and EOS tokens. Null and duplicate document ids are passed through.
    """
    model_proto = Path(model_path).read_bytes()
    model = PieceModel(model_proto)
    decoder = SentencePieceProcessor(model_proto=model_proto)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BYTES_PER_BATCH):
            ids, offsets = zip(
                *(model.encode(text, begin, end) for text in batch["text"].to_pylist())
            )
            columns = {
                "doc_id": batch["doc_id"],
                "ids": _to_list_array(ids),
                "begins": _to_list_array([doc_offsets[:-1] for doc_offsets in offsets]),
                "ends": _to_list_array([doc_offsets[1:] for doc_offsets in offsets]),
            }
            if verify:
                columns["decoded"] = pa.array(
                    [decoder.decode(token_ids.tolist()) for token_ids in ids],
                    pa.string(),
                )
            yield pa.record_batch(columns)

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().cast("binary").alias("text")
    )
    schema = "doc_id long, ids array<int>, begins array<int>, ends array<int>"
    return texts.mapInArrow(
        encode_batches, f"{schema}, decoded string" if verify else schema
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `(doc_id, ids)` rows to `(doc_id, text)`. Null token ids are skipped; a null array gives empty text."""
    decoder = SentencePieceProcessor(model_file=str(model_path))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(list_lengths(batch["ids"]), _BYTES_PER_BATCH):
                texts = [
                    decoder.decode(ids) if ids else ""
                    for ids in batch["ids"][rows].to_pylist()
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "text": pa.array(texts, pa.string()),
                    }
                )

    token_ids = encoded.select(
        F.col("doc_id").cast("long"), F.array_compact("ids").alias("ids")
    )
    return token_ids.mapInArrow(decode_batches, "doc_id long, text string")


class PieceModel:
    """A SentencePiece .model file, split into a normalizer and a segmenter with normalization disabled."""

    def __init__(self, source: bytes) -> None:
        fields = list(_iter_fields(source))
        sections = {number: value for number, value, _ in fields}
        trainer_spec = _parse_message(sections.get(_TRAINER, b""))
        normalizer_spec = _parse_message(sections.get(_NORMALIZER, b""))
        if not normalizer_spec.get(_ESCAPES_BLANKS, True):
            raise ValueError("Models that leave blanks unescaped are not supported")
        entries = (
            _parse_message(value) for number, value, _ in fields if number == _PIECE
        )
        pieces = [(entry[_PIECE_TEXT], entry.get(_PIECE_TYPE)) for entry in entries]

        user_symbols = sorted(
            (text for text, kind in pieces if kind == _USER_DEFINED),
            key=len,
            reverse=True,
        )
        self.normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b"")),
            protected=(
                re.compile(b"|".join(map(re.escape, user_symbols)))
                if user_symbols
                else None
            ),
            adds_blank=bool(normalizer_spec.get(_ADDS_BLANK, True)),
            blank_is_suffix=bool(trainer_spec.get(_BLANK_IS_SUFFIX, False)),
            squeezes_blanks=bool(normalizer_spec.get(_SQUEEZES_BLANKS, True)),
        )
        vocab_proto = b"".join(
            raw for number, _, raw in fields if number in (_PIECE, _TRAINER)
        )
        self._segmenter = SentencePieceProcessor(
            model_proto=vocab_proto + _NO_NORMALIZER
        )
        self._lengths = np.array(
            [1 if kind == _BYTE else len(text) for text, kind in pieces], np.int32
        )
        # A unigram model sums scores over the whole text, so chunking could change rounding and break ties differently.
        self._may_cut = trainer_spec.get(_MODEL_TYPE) == _BPE and not any(
            _WORD_START_PATTERN.search(text, 1) for text, _ in pieces
        )

    def encode(
        self, text: bytes, begin: bool = False, end: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of `text` and the byte offsets of the token boundaries."""
        normalized, source_offsets = self.normalizer.normalize(text)
        ids, lengths = self._segment(normalized)
        offsets = source_offsets[lengths_to_offsets(lengths)]
        id_parts = (
            [self._segmenter.bos_id()] * begin,
            ids,
            [self._segmenter.eos_id()] * end,
        )
        ids = np.concatenate([np.asarray(part, np.int32) for part in id_parts])
        return ids, np.concatenate(
            [offsets[: int(begin)], offsets, offsets[len(offsets) - end :]]
        )

    def _segment(self, normalized: bytes) -> tuple[np.ndarray, np.ndarray]:
        ids = np.concatenate(
            [
                np.array(self._segmenter.encode(chunk), np.int32)
                for chunk in self._parts(normalized)
            ]
        )
        if self._segmenter.unk_id() not in ids:
            return ids, self._lengths[ids]
        # An unknown token's length depends on the characters it covers, so it must be read from the surface form.
        surfaces = self._segmenter.encode_as_pieces(normalized.decode())
        return np.array(self._segmenter.encode(normalized)), np.array(
            [len(piece.encode()) for piece in surfaces]
        )

    def _parts(self, normalized: bytes) -> Iterator[bytes]:
        """Chunk the text at word starts, if no token can span them, to limit the segmenter's memory use."""
        start = 0
        while self._may_cut and (
            boundary := _WORD_START_PATTERN.search(normalized, start + _BYTES_PER_CALL)
        ):
            yield normalized[start : boundary.start()]
            start = boundary.start()
        yield normalized[start:]


def _to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]).astype(np.int32),
        np.concatenate(rows),
    )


def _parse_message(source: bytes) -> dict:
    return {number: value for number, value, _ in _iter_fields(source)}


def _iter_fields(source: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield the field number, value and raw bytes of each field in a protobuf message."""
    pos = 0
    while pos < len(source):
        start = pos
        tag, pos = _read_varint(source, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(source, pos)
        else:
            size, pos = (
                _read_varint(source, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = source[pos : pos + size], pos + size
        yield tag >> 3, value, source[start:pos]


def _read_varint(source: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while source[pos] & 0x80:
        value = value | (source[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | source[pos] << shift, pos + 1
