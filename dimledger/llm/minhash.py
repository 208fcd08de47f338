"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-shaped candidate graphs.

Documents with identical shingle sets are deduplicated first. In each bucket one member, the hub, is
compared with the others, so a bucket of m documents produces m - 1 candidate pairs. Two members can be
similar even if neither matches the hub, so the few buckets that still span multiple components are
resolved with additional hubs, block by block within tasks. No similar pair that shares a bucket is missed.

Aggregates are materialized before being joined back, because Spark's skew join optimization only
splits hot keys in joins between plain tables.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.functions.columns import columns
from dimledger.llm import arrays
from dimledger.llm.components import connected_components
from dimledger.llm.documents import map_texts, deduplicate_by_id, text_or_empty
from dimledger.llm.words import Words
from dimledger.llm.work import Workspace, broadcast_if_small, stored, with_prefix_sum

# Approximate block size in shingles. Each document adds a fixed overhead to its actual shingle count.
_BLOCK_SHINGLES = 1 << 20
_SHINGLES_PER_DOCUMENT = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Shingle size, similarity threshold and LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity s shares no bucket with probability about (1 - s^band_size)^bands.
    With the defaults that is 2 in a million at the threshold and 5 in a billion at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_size: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"sizes must be positive and min_percent at most 100: {self}"
            )


def near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id, n_shingles, component_id, kept` for each document.

    The smallest `doc_id` in each component is its `component_id`, and that document is marked as kept.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Text shorter than the shingle width forms
    one shingle. Text that is null or has no words has no shingles and matches nothing. Every match is
    verified against the full sets of 64-bit shingle hashes. Rows are deduplicated by ID, null IDs are
    dropped, other columns are ignored, and empty input produces an empty result.
    """
    return _find_duplicate_components(deduplicate_by_id(docs), method)


def drop_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row, with all input columns, for each document that `near_duplicates` keeps."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _find_duplicate_components(docs, method).filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").select(
        columns(docs.columns)
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes of each text as a ragged array."""
    words = Words.of(pc.ascii_lower(texts))
    is_shingle_start = arrays.window_fits_in_row(words.bounds, width)
    is_shingle_start[words.bounds[:-1][words.counts > 0]] = True
    offsets = arrays.lengths_to_offsets(arrays.row_sums(is_shingle_start, words.bounds))
    return arrays.distinct_per_row(
        words.phrase_hashes(width)[is_shingle_start], offsets
    )


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return each sorted set's minimum hash in each of `n_bins` hash ranges, or all zeros for an empty set.

    Each empty bin probes other bins in its own random order, shared across all sets, and copies the
    first originally non-empty bin (optimal densification; Shrivastava, 2017).
    """
    n_sets = len(offsets) - 1
    bin_indices = arrays.offsets_to_row_indices(
        offsets
    ) * n_bins + arrays.hash_to_bucket(hashes, n_bins)
    bin_starts = arrays.find_run_starts(bin_indices)
    values = np.zeros(n_sets * n_bins, np.uint64)
    is_filled = np.zeros(n_sets * n_bins, bool)
    values[bin_indices[bin_starts]], is_filled[bin_indices[bin_starts]] = (
        hashes[bin_starts],
        True,
    )

    empty_bins = np.flatnonzero(~is_filled & np.repeat(np.diff(offsets) > 0, n_bins))
    all_bins = np.arange(n_bins)
    for attempt in count():
        if len(empty_bins) == 0:
            return values.reshape(n_sets, n_bins)
        probe_offsets = (
            arrays.hash_to_bucket(arrays.mix64(attempt * n_bins + all_bins), n_bins)
            - all_bins
        )
        probed_bins = empty_bins + probe_offsets[empty_bins % n_bins]
        is_hit = is_filled[probed_bins]
        values[empty_bins[is_hit]] = values[probed_bins[is_hit]]
        empty_bins = empty_bins[~is_hit]


def _compute_sketches(texts: pa.Array, method: MinHashConfig) -> list:
    hashes, offsets = compute_shingle_sets(texts, method.shingle_words)
    bands = compute_signatures(
        hashes, offsets, method.bands * method.band_size
    ).reshape(-1, method.band_size)
    buckets = np.tile(np.arange(method.bands, dtype=np.uint64), len(texts))
    for values in bands.T:
        buckets = arrays.mix64(buckets) ^ values
    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(hashes, offsets[1:-1])
    ]
    bucket_lists = arrays.to_lists(
        buckets.view(np.int64), np.arange(len(texts) + 1) * method.bands
    )
    return [np.diff(offsets), digests, bucket_lists]


def _compute_shingle_lists(texts: pa.Array, width: int) -> list:
    hashes, offsets = compute_shingle_sets(texts, width)
    return [arrays.to_lists(hashes.view(np.int64), offsets)]


def _find_duplicate_components(docs: DataFrame, method: MinHashConfig) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    with Workspace(docs.sparkSession, "minhash") as workspace:
        schema = "n_shingles long, digest binary, buckets array<long>"
        sketches = workspace.save(
            map_texts(texts, partial(_compute_sketches, method=method), schema)
        )
        non_empty = sketches.filter("n_shingles > 0")
        originals = non_empty.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.count("*").alias("n")
        )
        duplicates = non_empty.join(
            workspace.save(originals.filter("n > 1")), "digest"
        ).filter("doc_id != original")
        duplicates = workspace.save(duplicates.select("doc_id", "original"))

        distinct_sketches = non_empty.join(
            broadcast_if_small(duplicates), "doc_id", "left_anti"
        )
        doc_buckets = distinct_sketches.select(
            "doc_id", F.explode("buckets").alias("bucket")
        )
        roots = _cluster_candidates(doc_buckets, texts, method, workspace)

        resolved = sketches.join(duplicates, "doc_id", "left").withColumn(
            "node", F.coalesce("original", "doc_id")
        )
        labelled = resolved.join(roots, "node", "left").withColumn(
            "component_id", F.coalesce("root", "node")
        )
        is_kept = (F.col("doc_id") == F.col("component_id")).alias("kept")
        return stored(
            labelled.select("doc_id", "n_shingles", "component_id", is_kept),
            "near-duplicates",
        )


def _cluster_candidates(
    doc_buckets: DataFrame,
    texts: DataFrame,
    method: MinHashConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the `(node, root)` connected components of all similar pairs among the `(doc_id, bucket)` rows."""
    hubs = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("hub"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    spokes = workspace.save(
        doc_buckets.join(workspace.save(hubs.drop("n")), "bucket").filter(
            "doc_id != hub"
        )
    )
    pairs = workspace.save(spokes.select("hub", "doc_id").distinct())
    candidates = _filter_by_doc_ids(
        texts, pairs.select(F.explode(F.array("hub", "doc_id"))), workspace
    )
    shingle_sets = workspace.save(
        map_texts(
            candidates,
            partial(_compute_shingle_lists, width=method.shingle_words),
            "shingles array<long>",
        )
    )
    roots = connected_components(
        _verify_candidate_pairs(pairs, shingle_sets, method, workspace), workspace
    )

    members = _find_unresolved_members(spokes, roots, workspace)
    if members.count():
        shingle_sets = workspace.save(
            _filter_by_doc_ids(shingle_sets, members.select("doc_id"), workspace)
        )
        candidate_ids = _prune_by_overlap_bound(
            members, shingle_sets, method, workspace
        )
        members = _find_unresolved_members(
            members.join(candidate_ids, "doc_id", "left_semi"), roots, workspace
        )
    if (
        members.count()
        and (
            edges := workspace.save(
                _find_remaining_edges(members, shingle_sets, method, workspace)
            )
        ).count()
    ):
        return connected_components(roots.union(edges), workspace)
    return roots


def _filter_by_doc_ids(
    df: DataFrame, doc_ids: DataFrame, workspace: Workspace
) -> DataFrame:
    """Filter a DataFrame of wide rows to the given document IDs with a semi join."""
    return df.join(
        broadcast_if_small(workspace.save(doc_ids.toDF("doc_id").distinct())),
        "doc_id",
        "left_semi",
    )


def _verify_candidate_pairs(
    pairs: DataFrame,
    shingle_sets: DataFrame,
    method: MinHashConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the `(hub, doc_id)` pairs whose full shingle sets meet the Jaccard similarity threshold."""
    joined = shingle_sets.join(broadcast_if_small(pairs, row_bytes=32), "doc_id").join(
        shingle_sets.toDF("hub", "hub_shingles"), "hub"
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("hub_shingles")
    similar_pairs = joined.filter(
        (100 + method.min_percent) * overlap >= method.min_percent * total_size
    )
    return workspace.save(similar_pairs.select("hub", "doc_id"))


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return members of multi-component buckets with their component and the bucket's minimum component, `least`."""
    labelled = members.select("bucket", "doc_id").join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    labelled = workspace.save(
        labelled.select(
            "bucket", "doc_id", F.coalesce("root", "doc_id").alias("component")
        )
    )
    return workspace.save(
        labelled.join(
            _find_multi_component_groups(labelled, "bucket", workspace), "bucket"
        )
    )


def _find_multi_component_groups(
    df: DataFrame, key: str, workspace: Workspace
) -> DataFrame:
    component_ranges = df.groupBy(key).agg(
        F.min("component").alias("least"), F.max("component").alias("greatest")
    )
    return workspace.save(component_ranges.filter("least < greatest").drop("greatest"))


def _prune_by_overlap_bound(
    members: DataFrame,
    shingle_sets: DataFrame,
    method: MinHashConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return IDs of members whose shingle overlap with all other components combined could meet the threshold.

    This upper bound never drops a true match. It prunes the large buckets caused by boilerplate at a
    cost linear in their text size.
    """
    shingles = (
        members.select("doc_id", "component").distinct().join(shingle_sets, "doc_id")
    )
    shingles = shingles.selectExpr(
        "doc_id", "component", "size(shingles) AS n", "explode(shingles) AS hash"
    )
    shared_by_doc = shingles.join(
        _find_multi_component_groups(shingles, "hash", workspace), "hash", "left_semi"
    ).groupBy("doc_id", "n")
    meets_threshold = 100 * F.col("count") >= method.min_percent * F.col("n").cast(
        "long"
    )
    return workspace.save(
        shared_by_doc.count().filter(meets_threshold).select("doc_id")
    )


def _find_remaining_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    method: MinHashConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return edges connecting the components of all similar members, without materializing candidate pairs.

    Documents that share buckets are packed together into size-limited blocks. Each block pair is compared
    once, in a single task, using only documents that share a bucket with another component in that pair.
    """
    sizes = shingle_sets.select(
        "doc_id", (F.size("shingles") + _SHINGLES_PER_DOCUMENT).alias("size")
    )
    docs = workspace.save(
        members.groupBy("doc_id", "component")
        .agg(F.min("least").alias("least"))
        .join(sizes, "doc_id")
    )
    doc_offsets = with_prefix_sum(
        docs, ["least", "component", "doc_id"], F.col("size"), "before", workspace
    )
    block_members = workspace.save(
        members.join(
            doc_offsets.selectExpr("doc_id", f"before div {_BLOCK_SHINGLES} AS block"),
            "doc_id",
        )
    )
    bucket_blocks = block_members.groupBy("bucket", F.col("block").alias("other"))
    bucket_blocks = workspace.save(
        bucket_blocks.agg(
            F.min("component").alias("low"), F.max("component").alias("high")
        )
    )
    assignments = block_members.join(bucket_blocks, "bucket").filter(
        "component != low or component != high"
    )
    assignments = assignments.selectExpr(
        "doc_id",
        "component",
        "block",
        "least(block, other) a",
        "greatest(block, other) b",
    )
    block_pairs = assignments.distinct().join(shingle_sets, "doc_id").groupBy("a", "b")
    return block_pairs.applyInArrow(
        lambda table: _build_star_edges(table, method.min_percent),
        "node long, root long",
    )


def _build_star_edges(table: pa.Table, min_percent: int) -> pa.Table:
    """Compare each document outside the largest component with the other block, returning fewer edges than rows."""
    components = table["component"].to_numpy().copy()
    blocks = table["block"].to_numpy()
    sizes = pc.list_value_length(table["shingles"]).to_numpy().astype(np.int64)
    offsets = arrays.lengths_to_offsets(sizes)
    codes = arrays.factorize(pc.list_flatten(table["shingles"]).to_numpy())
    in_other_block = blocks != blocks[0]

    # Build an inverted index from (shingle, block) to row indices.
    terms = 2 * codes + np.repeat(in_other_block, sizes)
    postings = arrays.offsets_to_row_indices(offsets)[np.argsort(terms)]
    index = arrays.to_lists(
        postings,
        arrays.lengths_to_offsets(np.bincount(terms, minlength=2 * codes.max() + 2)),
    )

    component_ids, counts = np.unique(components, return_counts=True)
    edges = []
    for hub in np.flatnonzero(components != component_ids[counts.argmax()]):
        query_terms = terms[offsets[hub] : offsets[hub + 1]] ^ in_other_block.any()
        overlap = np.bincount(
            index.take(query_terms).flatten().to_numpy(), minlength=len(sizes)
        )
        is_similar = (100 + min_percent) * overlap >= min_percent * (sizes + sizes[hub])
        root, *merged_ids = np.union1d(components[is_similar], components[hub]).tolist()
        components[np.isin(components, merged_ids)] = root
        edges += [(node, root) for node in merged_ids]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
    )
