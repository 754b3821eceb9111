"""Test token counts and SentencePiece encoding against the reference libraries run on unsplit texts."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from showtide.llm import pieces, token_counts
from showtide.llm.queries import COUNTING_TOKENIZER, PIECE_MODEL, resolve_tokenizer_path
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_edge_case_ids,
)
from tests.support.comparison import to_tuples

ROWS = with_edge_case_ids(
    [*EDGE_CASE_TEXTS, generate_text("long", 30_000), generate_text("short", 20)]
)
FRAGMENTS = [
    *"aZé1'.ßΣ東ﬁ①½ｶﾞ▁😀𓀀\n\t\x00\x01 ́​　´",
    " ",
    " ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
    "ﷺ",
]


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random texts dense in characters that are edge cases for normalization and splitting."""
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)]


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode(
                    texts
                ),
            )
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]


def with_character_map(rule: str, squeezes: bool) -> bytes:
    """Return the serialized model with its empty character map replaced by a precompiled SentencePiece map."""
    normalizer_spec = SentencePieceNormalizer(
        rule_name=rule,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=squeezes,
    ).serialized_normalizer_spec()
    length_varint = bytes(
        [
            len(normalizer_spec) & 0x7F | 0x80,
            len(normalizer_spec) >> 7 & 0x7F | 0x80,
            len(normalizer_spec) >> 14,
        ]
    )
    fields = pieces._iter_fields(Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes())
    return (
        b"".join(raw for field_number, _, raw in fields if field_number < 3)
        + b"\x1a"
        + length_varint
        + normalizer_spec
    )


def without_byte_pieces(model_type: int) -> bytes:
    """Return a serialized unigram (1) or BPE (2) model without byte fallback, so rare characters are unknown."""
    fields = pieces._iter_fields(with_character_map("nmt_nfkc", squeezes=True))
    retained_fields = (
        raw
        for field_number, value, raw in fields
        if field_number == 3 or field_number == 1 and b"<0x" not in value
    )
    return b"".join(retained_fields) + bytes([2 << 3 | 2, 2, 3 << 3, model_type])


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PIECE_MODEL])
def test_token_counts_match_reference(spark, name):
    counts_df = token_counts.count_tokens(
        make_documents_df(spark, ROWS), resolve_tokenizer_path(name), batch_bytes=500
    )
    texts = [text or "" for _, text in ROWS]
    expected = zip(
        (doc_id for doc_id, _ in ROWS),
        (len(text.encode()) for text in texts),
        reference_token_counts(name, texts),
    )
    assert Counter(to_tuples(counts_df)) == Counter(expected)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, "byte_bpe_50k.json", PIECE_MODEL])
def test_splitting_is_enabled_and_preserves_token_counts(name):
    load_counter = (
        token_counts._load_sentencepiece_counter
        if name.endswith(".model")
        else token_counts._load_json_counter
    )
    counter = token_counts._disable_unsafe_splitting(
        load_counter(Path(resolve_tokenizer_path(name)).read_bytes())
    )
    texts = generate_fuzz_texts(5000)
    assert counter.separators
    assert token_counts._count_batch_tokens(
        pa.array(texts), counter
    ).tolist() == reference_token_counts(name, texts)


def test_splitting_is_disabled_when_normalizer_prepends_text():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("start ")
    assert not token_counts._disable_unsafe_splitting(
        token_counts._load_json_counter(tokenizer.to_str().encode())
    ).separators


def test_ids_spans_and_decoded_texts_match_reference(spark):
    path = resolve_tokenizer_path(PIECE_MODEL)
    reference = SentencePieceProcessor(model_file=path)
    encoded_df = pieces.encode(make_documents_df(spark, ROWS), path, verify=True)
    rows, texts = to_tuples(encoded_df), dict(ROWS)
    assert Counter(row[0] for row in rows) == Counter(doc_id for doc_id, _ in ROWS)
    for doc_id, ids, begins, ends, decoded in rows:
        source = (texts[doc_id] or "").encode()
        assert ids == reference.encode(
            source, add_eos=True
        ) and decoded == reference.decode(ids)
        assert (
            b"".join(source[begin:end] for begin, end in zip(begins, ends, strict=True))
            == source
        )
    assert Counter(to_tuples(pieces.decode(encoded_df, path))) == Counter(
        (row[0], row[-1]) for row in rows
    )


@pytest.mark.parametrize(
    "rule, squeezes", [("nmt_nfkc", True), ("nmt_nfkc_cf", False), ("nfkc", True)]
)
def test_spans_map_to_source_offsets_with_precompiled_character_map(rule, squeezes):
    model_proto = with_character_map(rule, squeezes)
    model = pieces.PieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    for text in map(
        str.encode, [*generate_fuzz_texts(1500), " ".join(generate_fuzz_texts(1500))]
    ):
        ids, offsets = model.encode(text)
        expected = reference.encode_as_offset_mapping(text)
        assert (ids.tolist(), list(zip(offsets[:-1], offsets[1:]))) == (
            expected["ids"],
            expected["offsets"],
        ), text


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_unknown_token_spans_its_source_characters(model_type):
    model_proto = without_byte_pieces(model_type)
    num_texts_with_unk = 0
    model = pieces.PieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    for text in map(
        str.encode, [*generate_fuzz_texts(1500), " ".join(generate_fuzz_texts(1500))]
    ):
        ids, offsets = model.encode(text)
        expected = reference.encode_as_offset_mapping(text)
        assert (ids.tolist(), list(zip(offsets[:-1], offsets[1:]))) == (
            expected["ids"],
            expected["offsets"],
        ), text
        num_texts_with_unk += reference.unk_id() in ids
    assert num_texts_with_unk > 100


def test_bos_and_eos_tokens_have_empty_spans():
    model = pieces.PieceModel(Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes())
    ids, offsets = model.encode(b"the end", begin=True, end=True)
    assert (ids[0], ids[-1], offsets.tolist()) == (1, 2, [0, 0, 3, 7, 7])
