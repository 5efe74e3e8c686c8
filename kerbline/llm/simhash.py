"""Near-duplicate detection with SimHash fingerprints (Charikar) and sharded BK-trees.

Identical fingerprints are deduplicated into one node. If the 64 bits are split into more blocks
than the radius, two fingerprints within the radius differ in at most `radius` blocks (Manku et al.,
2007). Each combination of blocks therefore partitions the fingerprints into buckets, with one
BK-tree per bucket, and only a fingerprint's own buckets need to be searched. No match is missed.

Tasks build the trees in shards of bounded size; a skewed bucket is salted across several parts of
its shard. The trees are broadcast to the search tasks, or shuffled if they are too large to
broadcast. Tasks emit connected groups rather than every matching pair.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from kerbline.llm.arrays import (
    sizes_to_offsets,
    ranges,
    run_start_mask,
    slice_text_batches,
)
from kerbline.llm.bk_trees import BKForest
from kerbline.llm.frames import (
    discard,
    select_document_texts,
    broadcast_if_small,
    apply_per_group,
    materialize,
)
from kerbline.llm.sketches import split_lowercase_words
from kerbline.operators.frames import summarise
from kerbline.operators.graphs import connected_components
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import StagedTable

FINGERPRINT_BITS = 64

_SHINGLES_PER_BATCH = 2**15
_BYTE_LSB_MASK = 0x0101010101010101
# Add blocks until the expected bucket size meets this target, subject to a cap on combinations.
_BUCKET_SIZE, _MOST_CHOICES = 512, 128
_SHARDS_PER_TASK = 64
_TREE_SCHEMA = "keys binary, values binary, edges binary"


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Near duplicates have fingerprints that differ in at most `radius` bits.

    Shingles of `shingle_words` words are hashed by XXH64 with `seed`. Each part of a shard holds
    about `shard_size` fingerprints, and the trees are broadcast if their total size is at most
    `broadcast_bytes`. These two settings do not affect the results.
    """

    shingle_words: int = 5
    radius: int = 4
    seed: int = 42
    shard_size: int = 2**16
    broadcast_bytes: int = 32 * 2**20

    def __post_init__(self):
        if (
            min(self.shingle_words, self.shard_size) < 1
            or not 0 <= self.radius < FINGERPRINT_BITS
        ):
            raise ValueError("Sizes must be positive, and the radius from 0 to 63")


def simhash_groups(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed integer) and `component_id` for each row of `docs`.

    `component_id` is the smallest id in the row's connected component of near duplicates. Text is
    split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in more
    than half of the shingle hashes, counting duplicates, so a tie gives 0. A text with too few
    words forms a single shingle. A text that is null or has no words gets fingerprint 0 and is
    matched normally. Very long texts are not truncated; their shingles are hashed in batches.

    Duplicate rows get the same result. Rows without an id are matched normally. Columns other than
    `doc_id` and `text` are ignored, and empty input returns no rows.
    """

    def fingerprint_partition(batches):
        for batch in slice_text_batches(batches):
            fingerprints = compute_fingerprints(batch["text"], config).view(np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "node": fingerprints})

    fingerprints_df = materialize(
        select_document_texts(docs).mapInArrow(
            fingerprint_partition, "doc_id long, node long"
        )
    ).rows
    nodes = materialize(summarise(fingerprints_df, ["node"], first_id="min(doc_id)"))
    components = materialize(find_near_duplicate_components(nodes, config))
    membership_df = nodes.rows.join(broadcast_if_small(components), "node", "left")
    matched_df = membership_df.filter("component IS NOT NULL")
    representatives = materialize(
        summarise(matched_df, ["component"], head="min(first_id)")
    )
    membership_df = membership_df.selectExpr(
        "node", "first_id", "nvl(component, node) AS component"
    )
    labelled_df = skew_safe_join(
        membership_df, broadcast_if_small(representatives), ["component"], "left"
    )
    component_ids = materialize(
        labelled_df.selectExpr("node", "nvl(head, first_id) AS component_id")
    )
    discard(nodes, components, representatives)
    result_df = skew_safe_join(fingerprints_df, component_ids.rows, ["node"])
    return result_df.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_simhash_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep the rows of `docs`, with all columns, whose id is the smallest in a SimHash group.

    Filtering is by id: rows that share an id are all kept if it is the smallest in any group, and
    rows without an id are always kept. For null, empty and very long texts, see `simhash_groups`.
    """
    is_representative_expr = "bool_or(doc_id = component_id)"
    flagged_df = summarise(
        simhash_groups(docs, config), ["doc_id"], heads=is_representative_expr
    )
    duplicate_ids = materialize(flagged_df.filter("NOT heads").select("doc_id"))
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids.rows["doc_id"],
        "left_anti",
    )


def compute_fingerprints(texts: pa.Array, config: SimHash) -> np.ndarray:
    """Return the SimHash fingerprint of each text as an unsigned integer."""
    words, word_offsets = split_lowercase_words(texts)
    n_words = np.diff(word_offsets)
    widths = np.minimum(n_words, config.shingle_words)
    n_shingles = n_words - widths + (n_words > 0)
    shingle_offsets = sizes_to_offsets(n_shingles)
    votes = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for start in range(0, shingle_offsets[-1], _SHINGLES_PER_BATCH):
        shingle_indices = np.arange(
            start, min(start + _SHINGLES_PER_BATCH, shingle_offsets[-1])
        )
        text_indices = (
            np.searchsorted(shingle_offsets, shingle_indices, side="right") - 1
        )
        shingle_words = words.take(
            ranges(
                shingle_indices + (word_offsets - shingle_offsets)[text_indices],
                widths[text_indices],
            )
        )
        word_lists = pa.LargeListArray.from_arrays(
            sizes_to_offsets(widths[text_indices]), shingle_words
        )
        shingles = pc.binary_join(word_lists, b" ").to_numpy(zero_copy_only=False)
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(config.seed))
        _add_votes(
            votes, text_indices, np.fromiter(hashes, np.uint64, len(text_indices))
        )
    majority = 2 * votes > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def _add_votes(votes: np.ndarray, text_indices: np.ndarray, hashes: np.ndarray) -> None:
    """Add each text's per-bit counts to `votes`, using eight one-byte counters per 64-bit word.

    Hashes are summed in chunks of at most 255 so that the counters cannot overflow.
    """
    is_chunk_start = run_start_mask(text_indices)
    is_chunk_start[::255] = True
    chunk_starts = np.flatnonzero(is_chunk_start)
    packed_sums = [
        np.add.reduceat(hashes >> bit & _BYTE_LSB_MASK, chunk_starts)
        for bit in range(8)
    ]
    counts = np.stack(
        [packed.astype("<u8").view(np.uint8) for packed in packed_sums], axis=1
    )
    np.add.at(
        votes,
        text_indices[chunk_starts],
        counts.reshape(-1, FINGERPRINT_BITS).astype(np.int64),
    )


def bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one."""
    n_blocks = radius + 1
    while (
        n_fingerprints >> FINGERPRINT_BITS * (n_blocks - radius) // n_blocks
        > _BUCKET_SIZE
        and comb(n_blocks + 1, radius) <= _MOST_CHOICES
    ):
        n_blocks += 1
    boundaries = (FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1))
    block_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
    return list(map(sum, combinations(block_masks, n_blocks - radius)))


def find_near_duplicate_components(nodes: StagedTable, config: SimHash) -> DataFrame:
    """Return `node` and `component` for each distinct fingerprint that has a near duplicate."""

    def search_trees(batches):
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            arrays = {
                name: np.frombuffer(packed, np.uint64) for name, packed in row.items()
            }
            query_args = arrays.pop("buckets"), arrays.pop("queries")
            src, dst = (
                a.view(np.int64)
                for a in BKForest(**arrays).connect(*query_args, config.radius)
            )
            yield pa.record_batch({"src": src, "dst": dst, "place": dst})

    shards = _build_shards(nodes, config)
    searches_df = _pair_queries_with_trees(shards, config).select(
        "buckets", "queries", "keys", "values", "edges"
    )
    edges = materialize(
        searches_df.mapInArrow(search_trees, "src long, dst long, place long")
    )
    components_df = connected_components(edges.rows)
    discard(shards, edges)
    return components_df


def _n_tasks(df: DataFrame, n_units: int) -> int:
    return max(
        ceil(n_units / _SHARDS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _build_shards(nodes: StagedTable, config: SimHash) -> StagedTable:
    """Build one row per `shard` and `part`, holding its serialized BK-trees and queries."""
    masks = bucket_masks(nodes.count, config.radius)
    parallelism = nodes.rows.sparkSession.sparkContext.defaultParallelism
    # Shards are half full on average, so only a skewed bucket causes one to overflow.
    n_shards = max(ceil(2 * nodes.count * len(masks) / config.shard_size), parallelism)
    signed_masks = np.array(masks, np.uint64).view(np.int64)
    bucket_exprs = ", ".join(
        f"xxhash64({mask}L, node & {mask}L)" for mask in signed_masks
    )
    entries_df = nodes.rows.selectExpr(
        "node", f"explode(array({bucket_exprs})) AS bucket"
    )
    entries_df = entries_df.selectExpr("*", f"pmod(bucket, {n_shards}) AS shard")
    part_counts_df = summarise(
        entries_df, ["shard"], n_parts=f"ceil(count(*) / {config.shard_size})"
    )
    skewed_shards = materialize(part_counts_df.filter("n_parts > 1"))
    salted_df = skew_safe_join(
        entries_df, broadcast_if_small(skewed_shards), ["shard"], "left"
    ).selectExpr(
        *entries_df.columns,
        "nvl(n_parts, 1) n_parts",
        "nvl(pmod(xxhash64(node), n_parts), 0) part",
    )

    def build_trees(group: pa.Table):
        keys, values = (
            group[name].to_numpy().view(np.uint64) for name in ("bucket", "node")
        )
        arrays = {
            "buckets": keys,
            "queries": values,
            **vars(BKForest.build(keys, values)),
        }
        shard_metadata = (
            group.select(["shard", "part", "n_parts"]).slice(0, 1).to_pydict()
        )
        yield pa.record_batch(
            shard_metadata | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    partitioned_df = salted_df.repartition(
        _n_tasks(salted_df, n_shards), "shard", "part"
    )
    schema = f"shard long, part long, n_parts long, buckets binary, queries binary, {_TREE_SCHEMA}"
    shards = materialize(
        apply_per_group(partitioned_df, ["shard", "part"], build_trees, schema),
        tree_bytes="nvl(sum(length(keys) + length(values) + length(edges)), 0)",
        n_searches="nvl(sum(part + 1), 0)",
    )
    discard(skewed_shards)
    return shards


def _pair_queries_with_trees(shards: StagedTable, config: SimHash) -> DataFrame:
    """Join each part's queries to its own trees and to those of earlier parts in its shard."""
    join_keys = ["shard", "part", "tree_part"]
    n_tasks = _n_tasks(shards.rows, shards.measures["n_searches"])
    queries_df = shards.rows.selectExpr(
        "shard",
        "part",
        "explode(sequence(0L, part)) AS tree_part",
        "buckets",
        "queries",
    ).repartition(n_tasks, *join_keys)
    trees_df = shards.rows.drop("buckets", "queries").withColumnRenamed(
        "part", "tree_part"
    )
    if shards.measures["tree_bytes"] <= config.broadcast_bytes:
        return queries_df.join(broadcast(trees_df), ["shard", "tree_part"])
    replicated_trees_df = trees_df.selectExpr(
        "*", "explode(sequence(tree_part, n_parts - 1)) AS part"
    )
    return queries_df.join(
        replicated_trees_df.repartition(n_tasks, *join_keys).hint("merge"), join_keys
    )
