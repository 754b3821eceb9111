"""Exact substring deduplication (Lee et al. 2022) using merged Burrows-Wheeler transforms (BWTs).

Refining a single BWT of the whole corpus would shuffle every byte about a hundred times. Instead, suffixes are first
partitioned into independent groups: identical windows have the same minimizer, and all text segments that share a
minimizer go to the same group. A segment with a unique minimizer contains no duplicates and is skipped. Within a
group, a BWT is built for each shard, the BWTs are merged by interleave refinement, and the longest common prefix
(LCP) lengths give the intervals of identical windows. The earliest window in each interval is the first occurrence.
All other candidate windows are duplicates.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtide.functions.arrays import expand_ranges
from showtide.llm.batches import (
    rebatch_by_size,
    lengths_to_offsets,
    run_start_mask,
    text_bytes,
    slice_texts,
    to_binary,
)
from showtide.llm.burrows_wheeler import merge, build_bwt
from showtide.llm.collisions import find_colliding_records
from showtide.llm.documents import DOC_KEY_COLUMNS, with_doc_keys
from showtide.llm.minimizers import joined_repeats, iter_minimizer_runs
from showtide.llm.tables import skew_aware_join, get_shuffle_partitions, store
from showtide.sources.scratch import release

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "begin"]
_RUN_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("ordinal", "i8"),
        ("edition", "i8"),
        ("begin", "i4"),
        ("end", "i4"),
    ]
)
_SPANS_TYPE = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary"
_BYTES_PER_BATCH = 1 << 21
_SHARDS_PER_GROUP = 4
_SHARDS_PER_HOT_KEY = 32


def remove_duplicate_substrings(
    docs: DataFrame, window_size: int = 100, shard_bytes: int = 30_000
) -> DataFrame:
    """Return `(doc_id, n_bytes, removed, kept)` per row, with the removed UTF-8 byte spans and the remaining bytes.

    A byte is removed if it lies in a window of `window_size` bytes that also occurs earlier, in the same text or under
    a smaller `doc_id`. Windows may overlap, never span documents, and are matched against the original input. Removal
    can split a character, so `kept` is binary. Null text is treated as empty; see `documents.with_doc_keys` for null
    and duplicate ids. `shard_bytes` limits how much text is sorted at once and does not affect the result.
    """
    texts = with_doc_keys(docs).select(
        *DOC_KEY_COLUMNS, "doc_id", F.col("text").cast("binary")
    )
    candidates = store(
        _run_boundaries(_find_candidate_runs(texts, window_size), "sent")
    )
    segment_tables = _dedup_segments(
        _extract_passages(texts, candidates, window_size), window_size, shard_bytes
    )
    first_occurrences = _run_boundaries(
        _find_first_occurrences(segment_tables, window_size, shard_bytes), "original"
    )
    doc_boundaries = store(candidates.join(first_occurrences, DOC_KEY_COLUMNS, "left"))
    release(candidates, *segment_tables)

    def dedup_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BYTES_PER_BATCH):
            boundaries = zip(batch["sent"].to_pylist(), batch["original"].to_pylist())
            spans = [
                _covered_spans(set(candidate or ()) ^ set(original or ()), window_size)
                for candidate, original in boundaries
            ]
            deduped_texts = [
                _remove_spans(text, doc_spans)
                for text, doc_spans in zip(batch["text"].to_pylist(), spans)
            ]
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            columns = [
                batch["doc_id"],
                n_bytes,
                pa.array(spans, _SPANS_TYPE),
                pa.array(deduped_texts, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])

    return texts.join(
        doc_boundaries.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left"
    ).mapInArrow(dedup_batches, _RESULT_SCHEMA)


def _seed_lengths(window_size: int) -> list[int]:
    """Return increasing seed lengths for splitting hot minimizer keys, ending with the full window size."""
    return sorted(
        {max(window_size * percent // 100, 1) for percent in (32, 80, 96, 100)}
    )


def _find_candidate_runs(texts: DataFrame, window_size: int) -> DataFrame:
    """Find the runs of windows whose minimizer occurs more than once."""
    seed_length = _seed_lengths(window_size)[0]

    def iter_run_records(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            doc_keys = [batch[name].to_numpy() for name in DOC_KEY_COLUMNS]
            for runs in map(
                joined_repeats,
                iter_minimizer_runs(
                    *text_bytes(batch["text"]), window_size, seed_length
                ),
            ):
                records = np.empty(len(runs.keys), _RUN_DTYPE)
                records["key"], records["begin"], records["end"] = (
                    runs.keys,
                    runs.begins,
                    runs.ends,
                )
                records["ordinal"], records["edition"] = (
                    values[runs.texts] for values in doc_keys
                )
                yield records

    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    return find_colliding_records(
        texts.drop("doc_id"),
        iter_run_records,
        _RUN_DTYPE,
        expected=2 * total_bytes // (window_size - seed_length + 2),
    )


def _run_boundaries(runs: DataFrame, output_col: str) -> DataFrame:
    """Return the sorted begin and end offsets of each document's disjoint `runs`, merging adjacent runs."""
    endpoints = runs.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set("begin").alias("begins"), F.collect_set("end").alias("ends")
    )
    boundaries = F.concat(
        F.array_except("begins", "ends"), F.array_except("ends", "begins")
    )
    return endpoints.select(
        *DOC_KEY_COLUMNS, F.sort_array(boundaries).alias(output_col)
    )


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, window_size: int
) -> DataFrame:
    """Extract the bytes covered by each run of candidate windows."""

    def extract_passage(index: Column) -> Column:
        begin = F.get("sent", index)
        end = F.get("sent", index + 1)
        return F.struct(
            begin.alias("begin"),
            F.substring("text", begin + 1, end - begin + window_size - 1).alias("text"),
        )

    passages = F.transform(
        F.sequence(F.lit(0), F.size("sent") - 2, F.lit(2)), extract_passage
    )
    return texts.join(candidates.hint("shuffle_hash"), DOC_KEY_COLUMNS).select(
        *DOC_KEY_COLUMNS, F.inline(passages)
    )


def _dedup_segments(
    passages: DataFrame, window_size: int, shard_bytes: int
) -> list[DataFrame]:
    """Return materialized tables of `key`, `text` and earliest position, with each key small enough for one task.

    Later copies of a segment contain no first occurrences, so only the earliest is kept. Segments of a key that is
    still too large, such as a common phrase in many different contexts, are split again with a longer seed.
    """
    segment_tables = []
    for seed_length in _seed_lengths(window_size):
        grouped = _split_into_segments(passages, window_size, seed_length).groupBy(
            "key", "text"
        )
        segments = store(
            grouped.agg(F.min(F.struct(*_POSITION_COLUMNS)).alias("place")).select(
                "key", "text", "place.*"
            )
        )
        key_sizes = segments.groupBy("key").agg(F.sum(F.length("text")).alias("crowd"))
        hot_keys = store(
            key_sizes.filter(F.col("crowd") > shard_bytes * _SHARDS_PER_HOT_KEY)
        )
        release(passages)
        if seed_length == window_size or hot_keys.isEmpty():
            break
        flagged = skew_aware_join(segments, hot_keys, ["key"], spread=_POSITION_COLUMNS)
        segment_tables.append(
            store(flagged.filter(F.col("crowd").isNull()).drop("crowd"))
        )
        passages = store(
            flagged.filter(F.col("crowd").isNotNull()).select(
                *_POSITION_COLUMNS, "text"
            )
        )
        release(segments, hot_keys)
    return [*segment_tables, segments]


def _split_into_segments(
    passages: DataFrame, window_size: int, seed_length: int
) -> DataFrame:
    """Split each passage into overlapping segments, one per run of windows with the same minimizer."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data, offsets), begins = (
                text_bytes(batch["text"]),
                batch["begin"].to_numpy(),
            )
            for runs in iter_minimizer_runs(data, offsets, window_size, seed_length):
                sizes = runs.ends - runs.begins + window_size - 1
                texts = to_binary(
                    data[expand_ranges(offsets[runs.texts] + runs.begins, sizes)],
                    lengths_to_offsets(sizes),
                )
                columns = {
                    name: batch[name].take(runs.texts) for name in DOC_KEY_COLUMNS
                }
                columns |= {
                    "begin": (begins[runs.texts] + runs.begins).astype(np.int32),
                    "key": runs.keys,
                }
                # Drop the consecutive duplicate segments that periodic text produces.
                keep_mask = run_start_mask(runs.texts)
                keep_mask[1:] |= np.asarray(pc.not_equal(texts[1:], texts[:-1]), bool)
                yield pa.record_batch(columns | {"text": texts}).filter(keep_mask)

    return passages.mapInArrow(
        split_batches, "ordinal long, edition long, begin int, key long, text binary"
    )


def _find_first_occurrences(
    segment_tables: list[DataFrame], window_size: int, shard_bytes: int
) -> DataFrame:
    """Find the first occurrence of each distinct window, returned as runs of consecutive windows."""

    def search_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        texts = group["text"].combine_chunks()
        merged = merge(
            [
                build_bwt(*text_bytes(shard))
                for shard in slice_texts(texts, shard_bytes)
            ],
            window_size,
        )

        # Segments are sorted in corpus order, so the earliest window in an interval has the smallest position.
        offsets = text_bytes(texts)[1]
        interval_starts = np.flatnonzero(merged.common < window_size)
        min_positions = np.minimum.reduceat(
            offsets[merged.strings + 1] - merged.lengths, interval_starts
        )
        first_positions = np.sort(
            min_positions[merged.lengths[interval_starts] >= window_size]
        )

        segment_ids = np.searchsorted(offsets, first_positions, "right") - 1
        run_starts = np.flatnonzero(
            run_start_mask(first_positions - np.arange(len(first_positions)))
            | run_start_mask(segment_ids)
        )
        run_segments = group.select(_POSITION_COLUMNS).take(segment_ids[run_starts])
        begins = (
            run_segments["begin"].to_numpy()
            + first_positions[run_starts]
            - offsets[segment_ids[run_starts]]
        )
        ends = begins + np.diff(np.append(run_starts, len(first_positions)))
        return pa.table(
            {name: run_segments[name] for name in DOC_KEY_COLUMNS}
            | {"begin": begins, "end": ends}
        )

    segments = reduce(DataFrame.unionByName, segment_tables)
    total_bytes = segments.agg(F.sum(F.length("text"))).first()[0] or 0
    n_groups = total_bytes // (shard_bytes * _SHARDS_PER_GROUP) + 1
    grouped = segments.select(
        F.pmod(F.xxhash64("key"), F.lit(n_groups)).alias("group"),
        *_POSITION_COLUMNS,
        "text",
    )
    # Merging costs far more than reading, so set the partition count explicitly to stop AQE from coalescing by size.
    repartitioned = grouped.repartition(
        get_shuffle_partitions(grouped.sparkSession), "group"
    )
    return repartitioned.groupBy("group").applyInArrow(
        search_group, "ordinal long, edition long, begin long, end long"
    )


def _covered_spans(boundaries: set[int], window_size: int) -> list[tuple[int, int]]:
    """Return the merged byte spans covered by windows that start within each begin/end pair of `boundaries`."""
    sorted_boundaries, spans = sorted(boundaries), []
    for begin, end in zip(sorted_boundaries[::2], sorted_boundaries[1::2]):
        if spans and begin <= spans[-1][1]:
            begin = spans.pop()[0]
        spans.append((begin, end + window_size - 1))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[begin:end] for begin, end in zip(boundaries[::2], boundaries[1::2])
    )
