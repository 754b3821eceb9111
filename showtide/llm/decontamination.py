"""Detect training documents that contain benchmark items.

Items are indexed with BM25, using word bigrams as terms. Every passage of every document is a query, and block-max
WAND retrieves all items that score at least a given fraction of their self-match score. A retrieved item counts as
leaked if verification finds most of its question or most of its answer in the passages.

The index is broadcast in shards of bounded size, so document text is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtide.functions.arrays import list_lengths
from showtide.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    run_start_mask,
    text_bytes,
    slice_texts,
    word_spans,
)
from showtide.llm.documents import sanitize_text
from showtide.llm.tables import skew_aware_join, store
from showtide.llm.wand import BlockMaxIndex
from showtide.sources.scratch import release

_MATCHES_SCHEMA = "array<struct<item_id: long, score: double, question: double, answer: double, leaked: boolean>>"
_MATCH_FIELDS = {
    "item_id": "int64",
    "score": "double",
    "question": "double",
    "answer": "double",
    "leaked": "bool",
}
_PARTS = ("question", "answer")

# Non-ASCII punctuation and whitespace from the Latin-1, General Punctuation and CJK punctuation blocks.
_PUNCTUATION_PATTERN = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
_SCORE_SCALE = 1 << 30
_BYTES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class DecontaminationConfig:
    """Retrieval and verification settings.

    Passages are 2 * `stride` words long and overlap by half. Items are indexed in chunks of at most `stride` words,
    so a copied chunk always fits within one passage. A chunk is retrieved when it reaches the fraction `min_score` of
    its BM25 self-match score. An item's word is matched if it is part of an n-gram of `ngram` words that also occurs
    in the passages. A leak requires `min_overlap` of the question or the answer, and `min_words` matched words in
    total, since shorter matches occur by chance. `shard_words` bounds the index shard size without affecting results.
    """

    stride: int = 64
    k1: float = 1.2
    b: float = 0.75
    min_score: float = 0.25
    ngram: int = 3
    min_overlap: float = 0.7
    min_words: int = 8
    shard_words: int = 1_000_000


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split a benchmark's single `text` column, returning `(item_id, question, answer)`.

    The answer is the text after the last question mark. If there is none, the item is treated as a prompt and its
    continuation, and split at the first whitespace after the midpoint.
    """
    text = sanitize_text()
    question_length = F.length(F.regexp_extract(text, r"(?s)^.*\?(?=\s+\S)", 0))
    midpoint = F.floor(F.length(text) / 2).cast("int")
    split_pos = F.when(question_length > 0, question_length).otherwise(
        midpoint + F.regexp_instr(F.substr(text, midpoint + 1), F.lit(r"\s|$"))
    )
    return benchmark.select(
        "item_id",
        F.left(text, split_pos).alias("question"),
        F.substr(text, split_pos + 1).alias("answer"),
    )


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return `(doc_id, contaminated, matches)` for every row, given items with `item_id`, `question` and `answer`.

    `matches` lists every retrieved item with its best score, its question and answer overlap ratios, and a `leaked`
    flag. Case and punctuation are ignored. Null texts, questions and answers are treated as empty and match nothing,
    as does an empty items table. Duplicate items count once. Null and duplicate ids are passed through.
    """
    return _flag_contaminated(docs.select("doc_id", "text"), items, config).select(
        "row.doc_id", "contaminated", "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows of `docs` that `detect_contamination` does not flag as contaminated."""
    return (
        _flag_contaminated(docs, items, config)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )


def _flag_contaminated(
    docs: DataFrame, items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    result = materialized = docs.select(
        F.struct("*").alias("row"), F.array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for shard_id, shard in enumerate(_build_index_shards(items, config)):
        if shard_id:
            # Search each shard in a separate pass so that no task holds two shards in memory.
            previous = materialized
            materialized = store(result)
            release(previous)
        shard_matches = _search_shard(
            sanitize_text("row.text"),
            docs.sparkSession.sparkContext.broadcast(shard),
            config,
        )
        result = materialized.withColumn(
            "matches", F.sort_array(F.concat("matches", shard_matches))
        )
    return result.withColumn("contaminated", F.array_contains("matches.leaked", True))


def _build_index_shards(
    items: DataFrame, config: DecontaminationConfig
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield the items and weighted chunks of each shard. BM25 statistics are computed over the whole benchmark."""
    distinct_items = items.select(
        F.col("item_id").cast("long"),
        *[sanitize_text(part).alias(part) for part in _PARTS],
    ).distinct()
    tokenized = store(
        _tokenize_items(
            distinct_items.withColumn("item", F.monotonically_increasing_id()),
            config.stride,
        )
    )
    chunks = tokenized.select(
        "item", F.posexplode("pieces").alias("piece", "terms")
    ).withColumn("size", F.size("terms"))
    num_chunks, num_terms = chunks.agg(F.count("*"), F.sum("size")).first()
    if num_chunks:
        weighted_chunks = store(
            _bm25_impacts(chunks, num_chunks, num_terms / num_chunks, config)
        )
        num_shards = -(-num_terms // config.shard_words)
        for shard_id in range(num_shards):
            in_shard = F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard_id
            yield tokenized.filter(in_shard).drop("pieces").toArrow().sort_by(
                "item"
            ), weighted_chunks.filter(in_shard).toArrow()
        release(weighted_chunks)
    release(tokenized)


def _tokenize_items(items: DataFrame, stride: int) -> DataFrame:
    """Hash the words of each question and answer, and split each item's terms into chunks of roughly equal size."""

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_list_type = pa.list_(pa.int64())
        for batch in batches:
            parts = (_word_hashes(batch[part]) for part in _PARTS)
            questions, answers = (
                np.split(words, offsets[1:-1]) for words, offsets in parts
            )
            item_terms = (
                _bigram_hashes(np.concatenate(item)) for item in zip(questions, answers)
            )
            chunks = [
                np.array_split(terms, -(-len(terms) // stride)) if len(terms) else []
                for terms in item_terms
            ]
            columns = [
                pa.array(chunks, pa.list_(hash_list_type)),
                pa.array(questions, hash_list_type),
                pa.array(answers, hash_list_type),
            ]
            yield pa.record_batch(
                [batch["item"], batch["item_id"], *columns],
                ["item", "item_id", "pieces", *_PARTS],
            )

    schema = "item long, item_id long, pieces array<array<long>>, question array<long>, answer array<long>"
    return items.mapInArrow(tokenize_batches, schema)


def _bm25_impacts(
    chunks: DataFrame,
    num_chunks: int,
    avg_chunk_size: float,
    config: DecontaminationConfig,
) -> DataFrame:
    """Compute each chunk's `postings`: its terms and their BM25 weights, normalized to sum to the full score.

    Weights are rounded up to integers first so that their sums do not depend on summation order.
    """
    terms = chunks.select("item", "piece", "size", F.explode("terms").alias("term"))
    postings = terms.groupBy("item", "piece", "size", "term").agg(
        F.count("*").alias("tf")
    )
    doc_freq = F.count("*")
    term_idf = store(
        postings.groupBy("term").agg(
            F.log1p((num_chunks - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
        )
    )
    length_norm = config.k1 * (1 - config.b + config.b * F.col("size") / avg_chunk_size)
    weight = F.ceil(
        _SCORE_SCALE
        * F.col("idf")
        * F.col("tf")
        * (config.k1 + 1)
        / (F.col("tf") + length_norm)
    )
    impact = F.ceil(
        weight / F.sum(weight).over(Window.partitionBy("item", "piece")) * _SCORE_SCALE
    )
    normalized = skew_aware_join(
        postings, term_idf, ["term"], spread=["item"]
    ).withColumn("impact", impact)
    return normalized.groupBy("item", "piece").agg(
        F.collect_list(F.struct("term", "impact")).alias("postings")
    )


def _search_shard(
    text: Column, shard: Broadcast, config: DecontaminationConfig
) -> Column:
    @F.arrow_udf(_MATCHES_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searcher = _ShardSearcher(*shard.value, config)
        for texts in batches:
            results = [
                matches
                for text_slice in slice_texts(texts, _BYTES_PER_BATCH)
                for matches in searcher.matches(text_slice)
            ]
            yield pa.array(results, pa.list_(pa.struct(_MATCH_FIELDS)))

    # Mark the UDF nondeterministic so that Spark does not inline it into every filter on its result.
    return search.asNondeterministic()(text)


class _ShardSearcher:
    """Searches one index shard within a Spark task."""

    def __init__(
        self, items: pa.Table, chunks: pa.Table, config: DecontaminationConfig
    ) -> None:
        postings = chunks["postings"].combine_chunks()
        chunk_ids = np.repeat(np.arange(len(chunks)), list_lengths(postings))
        terms, impacts = (field.to_numpy() for field in postings.flatten().flatten())
        self._index = BlockMaxIndex(terms, chunk_ids, impacts)
        self._item_rows = np.searchsorted(
            items["item"].to_numpy(), chunks["item"].to_numpy()
        )
        self._items, self._test = items, config

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return the verification result of every item retrieved by one of its passages."""
        words, offsets = _word_hashes(texts)
        threshold = max(int(self._test.min_score * _SCORE_SCALE), 1)
        hits = defaultdict(list)
        for start, chunk_id, score in self._index.search(
            *self._queries(words, offsets), threshold
        ):
            text_idx = np.searchsorted(offsets, start, "right") - 1
            passage = words[
                start : min(start + 2 * self._test.stride + 1, offsets[text_idx + 1])
            ]
            hits[text_idx, self._item_rows[chunk_id]].append((score, passage.tolist()))
        results = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), item_hits in hits.items():
            scores, passages = zip(*item_hits)
            item_id = self._items["item_id"][item_idx].as_py()
            score = round(max(scores) / _SCORE_SCALE, 6)
            results[text_idx].append(
                (item_id, score, *self._verify(item_idx, passages))
            )
        return results

    def _queries(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (passage start, term) pairs as parallel arrays, keeping only indexed terms."""
        positions, terms = self._index.known_terms(_bigram_hashes(words))
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        within_text = positions + 1 < offsets[text_indices + 1]
        positions = positions[within_text]
        terms = terms[within_text]
        text_indices = text_indices[within_text]

        # Each term belongs to the two passages that overlap at its position.
        later_starts = (
            positions - (positions - offsets[text_indices]) % self._test.stride
        )
        passage_starts = np.concatenate(
            [
                later_starts,
                np.maximum(later_starts - self._test.stride, offsets[text_indices]),
            ]
        )
        radix = terms.max(initial=0) + 1
        packed_pairs = np.sort(passage_starts * radix + np.tile(terms, 2))
        return np.divmod(packed_pairs[run_start_mask(packed_pairs)], radix)

    def _verify(
        self, item_idx: int, passages: Iterable[list[int]]
    ) -> tuple[float, float, bool]:
        parts = [self._items[part][item_idx].as_py() for part in _PARTS]
        match_counts = [
            _count_matched_words(part, passages, min(self._test.ngram, len(part)))
            for part in parts
        ]
        overlaps = [
            count / max(len(part), 1) for count, part in zip(match_counts, parts)
        ]
        return (
            *overlaps,
            max(overlaps) >= self._test.min_overlap
            and sum(match_counts) >= self._test.min_words,
        )


def _count_matched_words(
    words: list[int], passages: Iterable[list[int]], ngram_size: int
) -> int:
    def iter_ngrams(sequence: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(sequence[start:] for start in range(ngram_size)))

    passage_ngrams = {ngram for passage in passages for ngram in iter_ngrams(passage)}
    return len(
        {
            start + offset
            for start, ngram in enumerate(iter_ngrams(words))
            if ngram in passage_ngrams
            for offset in range(ngram_size)
        }
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit polynomial hash of every lowercased word, and each text's offsets into those hashes."""
    data, offsets = text_bytes(
        pc.utf8_lower(pc.replace_substring_regex(texts, _PUNCTUATION_PATTERN, " "))
    )
    is_word_byte = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    starts, ends, word_counts = word_spans(is_word_byte, offsets)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.full(len(data), GOLDEN_RATIO_64).cumprod() * data, out=prefix_sums[1:])
    inverse_powers = np.full(
        len(data), pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64
    ).cumprod()[starts]
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers).view(
        np.int64
    ), lengths_to_offsets(word_counts)


def _bigram_hashes(words: np.ndarray) -> np.ndarray:
    unsigned = words.view(np.uint64)
    return mix64(mix64(unsigned[:-1]) + unsigned[1:]).view(np.int64)
