"""Near-duplicate detection with SimHash, using an anchor-point covering for candidate generation.

Each distinct fingerprint is replicated to all anchors within the covering radius plus the distance threshold, then
compared with the fingerprints assigned to those anchors. This finds every matching pair; see `covering` for why.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from showtide.functions.arrays import to_list_array
from showtide.llm.batches import rebatch_by_size
from showtide.llm.components import connected_components, merge_partners
from showtide.llm.covering import (
    COVERING_RADIUS,
    anchors_within,
    nearest_anchors,
    build_syndrome_tables,
)
from showtide.llm.documents import DOC_KEY_COLUMNS, with_doc_keys
from showtide.llm.tables import skew_aware_join, get_shuffle_partitions, store
from showtide.sources.scratch import release

_SEED = 42
_BYTES_PER_BATCH = 1 << 21
_SHINGLES_PER_BATCH = 1 << 15
_RESIDENTS_PER_BLOCK = 512

# Each anchor receives at most one of a fingerprint's hundreds of replicas; salting spreads that load further.
_NUM_SALTS = 16


def cluster_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` per row, where `component_id` is the cluster's smallest `doc_id`.

    Fingerprints are signed 64-bit values and match if their Hamming distance is at most `max_distance`. Null, empty
    and blank texts have fingerprint zero and are matched normally. Duplicate rows are preserved. Rows with null ids
    are clustered but never supply the `component_id`, so it is null for a cluster that contains only null ids.
    """
    fingerprints = store(_compute_fingerprints(docs, shingle))
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    with_roots = store(_with_roots(distinct_fingerprints, max_distance))
    component_ids = store(
        with_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    labeled = store(
        skew_aware_join(
            with_roots, component_ids, ["root"], spread=["fingerprint"]
        ).select("fingerprint", "component_id")
    )
    release(distinct_fingerprints, with_roots, component_ids)
    return skew_aware_join(
        fingerprints, labeled, ["fingerprint"], spread=DOC_KEY_COLUMNS
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster, as defined by `cluster_near_duplicates`.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    distinct_fingerprints = store(
        _compute_fingerprints(docs, shingle)
        .groupBy("fingerprint")
        .agg(F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"))
    )
    first_per_cluster = (
        _with_roots(distinct_fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
    )
    retained_keys = store(first_per_cluster.select("first.*"))
    release(distinct_fingerprints)
    unique_rows = (
        with_doc_keys(docs)
        .select(*DOC_KEY_COLUMNS, "row")
        .dropDuplicates(DOC_KEY_COLUMNS)
    )
    return unique_rows.join(retained_keys, DOC_KEY_COLUMNS).select("row.*")


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Compute the 64-bit SimHash: a bit is set if it is set in over half of the shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle` words is
    treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def find_similar_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return `(node, partners)` rows pairing a fingerprint with smaller fingerprints within `max_distance` bits."""
    search_radius = COVERING_RADIUS + max_distance
    syndrome_tables = distinct_fingerprints.sparkSession.sparkContext.broadcast(
        build_syndrome_tables(search_radius)
    )

    @F.arrow_udf("int")
    def assign_anchor(fingerprints: pa.Array) -> pa.Array:
        return pa.array(
            nearest_anchors(fingerprints.to_numpy(), syndrome_tables.value[0])
        )

    def replicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes, anchors in anchors_within(
                batch["fingerprint"].to_numpy(), search_radius, *syndrome_tables.value
            ):
                yield pa.record_batch(
                    {"node": nodes, "anchors": to_list_array(anchors)}
                )

    def is_match(candidate: Column) -> Column:
        return (candidate < F.col("node")) & (
            F.bit_count(candidate.bitwiseXOR(F.col("node"))) <= max_distance
        )

    blocks = _anchor_blocks(
        store(
            distinct_fingerprints.select(
                "fingerprint", assign_anchor("fingerprint").alias("anchor")
            )
        )
    )
    base_key = F.col("anchor") * _NUM_SALTS
    salted_blocks = blocks.select(
        F.explode(F.sequence(base_key, base_key + (_NUM_SALTS - 1))).alias("host"),
        "residents",
    )

    # Replication expands the data hundreds of times, so repartition first to match the downstream parallelism.
    repartitioned = distinct_fingerprints.select("fingerprint").repartition(
        get_shuffle_partitions(distinct_fingerprints.sparkSession), "fingerprint"
    )
    replicas = repartitioned.mapInArrow(replicate, "node long, anchors array<int>")
    replicas = replicas.select("node", F.explode("anchors").alias("anchor"))
    salted_replicas = replicas.select(
        "node", (base_key + F.pmod(F.hash("node"), F.lit(_NUM_SALTS))).alias("site")
    )
    matches = salted_replicas.join(
        salted_blocks.hint("shuffle_hash"),
        (F.col("site") == F.col("host")) & F.exists("residents", is_match),
    )
    return matches.select("node", F.filter("residents", is_match).alias("partners"))


def _anchor_blocks(assignments: DataFrame) -> DataFrame:
    """Collect each anchor's fingerprints into arrays, splitting large groups into blocks to keep the arrays small."""
    block_counts = assignments.groupBy("anchor").agg(
        F.ceil(F.count("*") / _RESIDENTS_PER_BLOCK).alias("blocks")
    )
    with_block_counts = skew_aware_join(
        assignments,
        store(block_counts.filter(F.col("blocks") > 1)),
        ["anchor"],
        spread=["fingerprint"],
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1)))
    return with_block_counts.groupBy("anchor", block_id).agg(
        F.collect_list("fingerprint").alias("residents")
    )


def _with_roots(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    forest = merge_partners(
        find_similar_fingerprints(distinct_fingerprints, max_distance)
    )
    roots = connected_components(forest).withColumnRenamed("node", "fingerprint")
    return distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _compute_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BYTES_PER_BATCH):
            fingerprints = [
                fingerprint(text, shingle) for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = with_doc_keys(docs).select(
        *DOC_KEY_COLUMNS, "doc_id", F.col("text").cast("binary")
    )
    return texts.mapInArrow(
        hash_texts, "ordinal long, edition long, doc_id long, fingerprint long"
    )
