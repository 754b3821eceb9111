"""Remove exact and near-duplicate lines across a corpus.

Lines that share a MinHash band fall into the same LSH bucket. Within a bucket, lines are linked based on the exact
Jaccard similarity of their character shingles, and a distributed union-find merges those edges into connected
components. Only the first line of each component is kept.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtide.llm.batches import rebatch_by_size, run_start_mask
from showtide.llm.collisions import find_colliding_records
from showtide.llm.components import FOREST_SCHEMA, connected_components, merge_links
from showtide.llm.documents import DOC_KEY_COLUMNS, with_doc_keys, sanitize_text
from showtide.llm.line_signatures import (
    NUM_BINS,
    band_keys,
    jaccard_matrix,
    rows_per_band,
    shingle_codes,
)
from showtide.llm.tables import skew_aware_join, store
from showtide.sources.scratch import release

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "line_no"]
_BAND_DTYPE = np.dtype([("key", np.int64), ("digest", np.int64)])
_BYTES_PER_BATCH = 1 << 18

# For block sizing, a line counts once per 2^12 bytes. The low bits of its digest store log2 of that weight.
_TYPICAL_LINE_BITS = 12
_SIZE_CLASS_MASK = 31


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate line detection.

    Two trimmed lines are linked if their sets of `shingle`-character shingles have a Jaccard similarity of at least
    `threshold`. LSH finds a pair at the threshold with probability `recall`, and more similar pairs more reliably.
    `block_lines` bounds how many lines are compared at once without affecting results.
    """

    threshold: float = 0.8
    shingle: int = 5
    recall: float = 0.995
    block_lines: int = 256


def dedup_lines(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate lines and return `(doc_id, text, n_lines, n_removed, removed_lines)` for every row.

    Line numbers are zero-based. Each component keeps the line with the smallest `doc_id`, then the lowest line
    number; see `documents.with_doc_keys` for null and duplicate ids. Blank lines are always kept and are not
    counted. Null text stays null.
    """
    rebuilt = _rebuild_texts(docs, _find_canonical_lines(docs, config))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return rebuilt.select("row.doc_id", "text", "n_lines", n_removed, "removed_lines")


def drop_duplicate_lines(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `docs` with the text from `dedup_lines`, dropping documents that lost all their non-blank lines."""
    rebuilt = _rebuild_texts(docs, _find_canonical_lines(docs, config))
    retained_docs = rebuilt.filter(
        F.col("kept").isNotNull() | ~_has_word(sanitize_text("row.text"))
    )
    return retained_docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _find_canonical_lines(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the numbers of the canonical lines (first in their component) for each document that has any."""
    numbered_lines = with_doc_keys(docs).select(
        *DOC_KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = numbered_lines.filter(_has_word(F.col("line"))).withColumn(
        "line", F.trim("line")
    )
    size_class = F.greatest(
        F.ceil(F.log2(F.octet_length("line"))) - _TYPICAL_LINE_BITS, F.lit(0)
    )
    lines = lines.withColumn(
        "digest", F.xxhash64("line").bitwiseAND(~_SIZE_CLASS_MASK).bitwiseOR(size_class)
    )

    # Group by two hashes to collapse exact duplicates into one node without shuffling their text.
    first_occurrences = lines.groupBy("digest", F.xxhash64("digest", "line")).agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("place")
    )
    nodes = store(
        first_occurrences.select(
            "digest", "place", F.monotonically_increasing_id().alias("node")
        )
    )

    members = _bucket_members(lines, nodes.count(), config)
    candidate_nodes = nodes.join(members.select("digest").distinct(), "digest").select(
        "node", "place.*"
    )
    candidate_lines = store(
        lines.join(candidate_nodes.hint("shuffle_hash"), _POSITION_COLUMNS)
        .select("digest", "node", "line")
        .distinct()
    )
    roots = _cluster_lines(members, candidate_lines, config)

    components = nodes.join(roots, "node", "left").groupBy(F.coalesce("root", "node"))
    canonical_positions = components.agg(F.min("place").alias("place")).select(
        "place.*"
    )
    canonical_lines = store(
        canonical_positions.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_list("line_no").alias("kept")
        )
    )
    release(nodes, members, candidate_lines, roots)
    return canonical_lines


def _bucket_members(
    lines: DataFrame, num_distinct_lines: int, config: SimilarityConfig
) -> DataFrame:
    """Return `(key, digest, blocks)` for buckets with multiple lines, deduplicating buckets with identical members."""
    band_size = rows_per_band(config.threshold, config.recall)

    def iter_band_records(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in rebatch_by_size(
            batches, "line", _BYTES_PER_BATCH, per_row=NUM_BINS // 4
        ):
            keys = band_keys(batch["line"], config.shingle, band_size)
            records = np.empty(keys.shape, _BAND_DTYPE)
            records["key"], records["digest"] = keys, batch["digest"].to_numpy()
            yield records.ravel()

    collisions = store(
        find_colliding_records(
            lines.select("digest", "line"),
            iter_band_records,
            _BAND_DTYPE,
            num_distinct_lines * (NUM_BINS // band_size),
        ).distinct()
    )
    num_blocks = F.least(
        F.ceil(F.sum(_line_size_bound()) / config.block_lines), F.count("*")
    ).alias("blocks")
    fingerprints = collisions.groupBy("key").agg(
        num_blocks,
        F.min("digest").alias("least"),
        F.bit_xor("digest").alias("checksum"),
    )
    distinct_buckets = fingerprints.groupBy("blocks", "least", "checksum").agg(
        F.min("key").alias("key")
    )
    buckets = store(distinct_buckets.select("key", "blocks"))
    members = store(
        skew_aware_join(collisions, buckets, ["key"], spread=["digest"], how="inner")
    )
    release(collisions, buckets)
    return members


def _cluster_lines(
    members: DataFrame, candidate_lines: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `(node, root)`. Comparing within blocks first merges most of a large near-duplicate cluster."""
    blocks = members.withColumn(
        "block", F.pmod(F.xxhash64("key", "digest"), F.col("blocks"))
    ).join(candidate_lines, "digest")
    roots = connected_components(
        _link_similar_lines(
            blocks.withColumn("tile", F.xxhash64("key", "block")), config
        )
    )
    if members.filter(F.col("blocks") > 1).isEmpty():
        return roots

    members_with_roots = blocks.filter(F.col("blocks") > 1).join(roots, "node", "left")
    large_buckets = store(
        members_with_roots.withColumn("node", F.coalesce("root", "node")).drop("root")
    )
    cross_block_edges = _link_similar_lines(
        _cross_block_tiles(large_buckets, config.block_lines), config
    )
    final_roots = connected_components(cross_block_edges.unionByName(roots))
    release(roots, large_buckets)
    return final_roots


def _cross_block_tiles(large_buckets: DataFrame, block_lines: int) -> DataFrame:
    """Pair lines outside a bucket's largest component with every block. No other pair can merge components."""
    component_sizes = large_buckets.groupBy("key", "blocks", "node").agg(
        F.sum(_line_size_bound()).alias("room")
    )
    num_parts = F.least(
        F.ceil((F.sum("room") - F.max("room")) / block_lines), F.max("blocks")
    ).alias("parts")
    tiling_plans = component_sizes.groupBy("key").agg(
        F.max(F.struct("room", "node"))["node"].alias("largest"), num_parts
    )
    members_with_plans = skew_aware_join(
        large_buckets,
        store(tiling_plans.filter(F.col("parts") > 0)),
        ["key"],
        spread=["digest"],
        how="inner",
    )

    def index_range(count_column: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count_column) - 1)

    assigned_part = F.pmod(F.xxhash64("digest"), F.col("parts"))
    block_tiles = F.transform(
        index_range("parts"), lambda part: F.xxhash64("key", "block", part)
    )
    part_tiles = F.transform(
        index_range("blocks"), lambda block: F.xxhash64("key", block, assigned_part)
    )
    tiles = F.when(F.col("node") == F.col("largest"), block_tiles).otherwise(
        F.array_union(block_tiles, part_tiles)
    )
    return members_with_plans.select(F.explode(tiles).alias("tile"), "node", "line")


def _line_size_bound() -> Column:
    return F.expr(f"shiftleft(1L, int(digest & {_SIZE_CLASS_MASK}))")


def _link_similar_lines(tiled_lines: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a union-find forest connecting the similar lines within each tile."""

    def iter_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in _rebatch_by_tile(batches):
            (hashes, line_indices), nodes = (
                shingle_codes(batch["line"], config.shingle),
                batch["node"].to_numpy(),
            )
            tile_offsets = np.append(
                np.flatnonzero(run_start_mask(batch["tile"].to_numpy())), len(nodes)
            )
            pairs = []
            for tile_offset, (start, end) in zip(
                tile_offsets.tolist(),
                pairwise(line_indices.searchsorted(tile_offsets).tolist()),
            ):
                is_similar = (
                    jaccard_matrix(
                        hashes[start:end], line_indices[start:end] - tile_offset
                    )
                    >= config.threshold
                )
                pairs.append(np.array(is_similar.nonzero()) + tile_offset)
            pairs = np.hstack(pairs)
            yield nodes[pairs[:, pairs[0] < pairs[1]]]

    partitioned = (
        tiled_lines.select("tile", "node", "line")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return partitioned.mapInArrow(
        lambda batches: merge_links(iter_edges(batches)), FOREST_SCHEMA
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows already sorted by tile into small batches without splitting a tile."""
    pending, pending_tile = [], None
    for batch in rebatch_by_size(batches, "line", _BYTES_PER_BATCH):
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(tiles.searchsorted(tiles[-1]))
        if tiles[-1] != pending_tile and (pending or last_tile_start):
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending = [*pending, batch[last_tile_start:]]
        pending_tile = tiles[-1]
    if pending:
        yield pa.concat_batches(pending)


def _has_word(text: Column) -> Column:
    """Check for non-whitespace text. The first character usually suffices, which avoids decoding for the regex."""
    return (F.ascii(text) > 0x20) | text.rlike(r"\S")


def _rebuild_texts(docs: DataFrame, canonical_lines: DataFrame) -> DataFrame:
    joined = (
        with_doc_keys(docs)
        .select(*DOC_KEY_COLUMNS, "row")
        .join(canonical_lines.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left")
    )
    split_docs = joined.select(
        "row", "kept", F.split(sanitize_text("row.text"), "\n").alias("lines")
    )
    non_blank_indices = F.array_compact(
        F.transform("lines", lambda line, line_no: F.when(_has_word(line), line_no))
    )
    removed_indices = F.array_except("worded", F.coalesce("kept", F.array()))
    annotated_docs = split_docs.withColumn("worded", non_blank_indices).withColumn(
        "removed_lines", removed_indices
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.get("lines", line_no)), "\n"
    )
    is_unchanged = F.size("removed_lines") == 0
    return annotated_docs.withColumns(
        {
            "text": F.when(is_unchanged, F.col("row.text")).otherwise(text),
            "n_lines": F.size("worded").cast("long"),
        }
    )
