"""Near-duplicate detection with MinHash, LSH banding and star-shaped candidate edges.

Identical texts are collapsed into one node. Each node is hashed to one bucket per band and compared
only with that bucket's centre, so a bucket of n nodes yields n - 1 candidate pairs. Each pair is
verified against the full shingle sets.

Two members may be similar to each other but not to the centre. If a bucket's other members still
span several connected components, each member outside the largest is also used as a centre. This
second pass runs inside tasks, on tiles of bounded size, and emits only links that merge components.
Parity sketches prune most of its pairs before verification, using a bound with no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from kerbline.llm.arrays import (
    array_from_offsets,
    distinct,
    flatten_to_bytes,
    sizes_to_offsets,
    ranges,
    slice_text_batches,
)
from kerbline.llm.frames import (
    TEXT_KEY,
    repartition_by_tile,
    discard,
    select_document_texts,
    broadcast_if_small,
    apply_per_group,
    bloom_semi_join,
    materialize,
    assign_tiles,
)
from kerbline.llm.sketches import (
    MinHash,
    intersection_sizes,
    compute_parity_sketches,
    parity_width,
    compute_shingle_sets,
    compute_signatures,
)
from kerbline.operators.frames import first_per_key, summarise
from kerbline.operators.graphs import connected_components_from_staged
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import StagedTable
from kerbline.session import rows_per_task

_HAS_WORDS = r"coalesce(text, '') RLIKE r'[^\x20\x09-\x0D]'"
_LINK_SCHEMA = "src long, dst long, place long"
# Each side of a tile holds this many shingles per row of the task's row budget. The weight adds a
# fixed cost per text, which also bounds the number of texts.
_SHINGLES_PER_ROW = 3
_WEIGHT = "n_shingles + 1000"


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` per row of `docs` (`doc_id`, `text`).

    `component_id` is the smallest id in the row's connected component of near duplicates, and
    `kept` is true if it equals `doc_id`. A text that is null or has no words is never linked. Long
    texts are processed in full, so task memory grows with text length.

    Duplicate rows get the same result. A row with a null id is linked like any other, but kept only
    if every id in its component is null. Other columns are ignored, and empty input returns no
    rows.
    """
    sketches = _compute_sketches(docs, minhash).rows
    assignments = broadcast_if_small(_assign_components(docs, sketches, minhash))
    joined = skew_safe_join(
        sketches.select("doc_id", "n_shingles", "key"), assignments, ["key"], "left"
    )
    labelled = joined.selectExpr(
        "doc_id", "n_shingles", "nvl(component_id, doc_id) AS component_id"
    )
    return labelled.selectExpr("*", "doc_id <=> component_id AS kept")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per component of `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, once even if duplicated. Rows without words are all kept.
    """
    sketches = _compute_sketches(docs, minhash)
    duplicates = broadcast_if_small(
        _assign_components(docs, sketches.rows, minhash)
    ).filter("NOT is_head")
    discard(sketches)
    keyed_rows = docs.filter(_HAS_WORDS).select(
        struct("*").alias("row"), expr(TEXT_KEY).alias("key")
    )
    unique_rows = first_per_key(
        keyed_rows, ["key"], "row.doc_id NULLS LAST, xxhash64(string(row))"
    )
    deduplicated = unique_rows.join(duplicates, "key", "left_anti").select("row.*")
    return deduplicated.union(docs.filter(f"NOT {_HAS_WORDS}"))


def _with_text_key(docs: DataFrame) -> DataFrame:
    return select_document_texts(docs, f"{TEXT_KEY} AS key")


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> StagedTable:
    def sketch_batches(batches):
        for batch in slice_text_batches(batches):
            shingles, shingle_offsets = compute_shingle_sets(
                batch["text"], minhash.shingle_words
            )
            signatures = compute_signatures(
                shingles, shingle_offsets, minhash.bins
            ).ravel()
            signature_offsets = minhash.bins * np.arange(len(shingle_offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key": batch["key"],
                    "n_shingles": np.diff(shingle_offsets),
                    "signature": array_from_offsets(
                        signatures, signature_offsets, pa.binary()
                    ),
                }
            )

    schema = "doc_id long, key binary, n_shingles long, signature binary"
    return materialize(_with_text_key(docs).mapInArrow(sketch_batches, schema))


def _assign_components(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash
) -> StagedTable:
    """Return `key`, `component_id` and `is_head` for each text with exact or near duplicates."""
    unique_texts = summarise(
        sketches.filter("n_shingles > 0"),
        ["key"],
        first_id="min(doc_id)",
        copies="count(*)",
        n_shingles="first(n_shingles)",
        signature="first(signature)",
    )
    nodes = materialize(
        unique_texts.selectExpr("*", "monotonically_increasing_id() AS node")
    )
    members = _find_bucket_members(nodes.rows, minhash)
    star_edges = materialize(members.rows.select("centre", "node").distinct())
    shingle_sets = _compute_candidate_sets(
        docs,
        skew_safe_join(
            nodes.rows, broadcast_if_small(star_edges), ["node"], "left_semi"
        ),
        minhash,
    )

    links = _verify_star_links(star_edges, shingle_sets.rows, minhash)
    components = materialize(connected_components_from_staged(links, spread=True))
    residual_tiles = _build_residual_tiles(
        members.rows, components, shingle_sets.rows, minhash
    )
    if (
        residual_tiles.count
        and (
            extra_links := _verify_tile_links(
                residual_tiles, shingle_sets.rows, minhash
            )
        ).count
    ):
        components = materialize(
            connected_components_from_staged(
                materialize(links.rows.union(extra_links.rows)), spread=True
            )
        )

    clustered = nodes.rows.join(broadcast_if_small(components), "node", "left")
    clustered = clustered.filter("copies > 1 OR component IS NOT NULL")
    clustered = clustered.selectExpr(
        "key", "first_id", "nvl(component, node) AS component"
    )
    representative_expr = "min(struct(first_id IS NULL AS unnamed, first_id, key))"
    representatives = materialize(
        summarise(clustered, ["component"], head=representative_expr)
    )
    labelled = skew_safe_join(
        clustered, broadcast_if_small(representatives), ["component"]
    ).selectExpr("key", "head.first_id AS component_id", "head.key = key AS is_head")
    assignments = materialize(labelled)
    discard(
        nodes,
        members,
        star_edges,
        shingle_sets,
        links,
        components,
        residual_tiles,
        representatives,
    )
    return assignments


def _find_bucket_members(nodes: DataFrame, minhash: MinHash) -> StagedTable:
    """Return each `node` of every non-singleton LSH bucket, with the bucket's `size` and `centre`."""
    banded = nodes.selectExpr("*", f"explode(sequence(0, {minhash.bands - 1})) AS band")
    bucket_expr = (
        f"xxhash64(band, substr(signature, band * {minhash.rows} + 1, {minhash.rows}))"
    )
    entries = banded.selectExpr(
        f"{bucket_expr} AS bucket", "band", "node", "n_shingles"
    )
    buckets = summarise(entries, ["bucket"], size="count(*)", centre="min(node)")
    return materialize(skew_safe_join(entries, buckets.filter("size > 1"), ["bucket"]))


def _compute_candidate_sets(
    docs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> StagedTable:
    """Return the `shingles`, `parity` and `signature` of each candidate `node`."""
    candidate_keys = materialize(candidates.select("key", "node", "signature"))
    prefiltered = bloom_semi_join(
        _with_text_key(docs).drop("doc_id"), candidate_keys, "key"
    )
    unique_texts = first_per_key(prefiltered, ["key"], "key")

    def to_binary_array(words: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return array_from_offsets(words, offsets * words.itemsize, pa.binary())

    def shingle_batches(batches):
        for batch in slice_text_batches(batches):
            batch_sets = compute_shingle_sets(batch["text"], minhash.shingle_words)
            with_shingles = batch.select(["node", "signature"]).append_column(
                "shingles", to_binary_array(*batch_sets)
            )
            yield with_shingles.append_column(
                "parity", to_binary_array(*compute_parity_sketches(*batch_sets))
            )

    schema = "node long, signature binary, shingles binary, parity binary"
    shingle_sets = materialize(
        unique_texts.join(candidate_keys.rows, "key").mapInArrow(
            shingle_batches, schema
        )
    )
    discard(candidate_keys)
    return shingle_sets


def _pairs_to_links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    src, dst = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.record_batch({"src": src, "dst": dst, "place": src})


def _verify_star_links(
    star_edges: StagedTable, shingle_sets: DataFrame, minhash: MinHash
) -> StagedTable:
    """Return the centre-to-member edges whose full shingle sets meet the similarity threshold."""

    def is_link(centre_set: pa.Scalar, member_set: pa.Scalar) -> bool:
        a, b = (
            np.frombuffer(packed.as_py(), np.uint64)
            for packed in (centre_set, member_set)
        )
        return minhash.links(
            intersection_sizes(a, b, sizes_to_offsets([len(b)]))[0], len(a), len(b)
        )

    def verify_batches(batches):
        for batch in batches:
            rows = zip(*batch.select(["centre", "node", "own", "other"]))
            yield _pairs_to_links(
                [
                    (a.as_py(), b.as_py())
                    for a, b, *set_pair in rows
                    if is_link(*set_pair)
                ]
            )

    edges = broadcast_if_small(star_edges).filter("node != centre")
    with_member_sets = edges.join(
        shingle_sets.selectExpr("node", "shingles AS other"), "node"
    )
    pairs = skew_safe_join(
        with_member_sets,
        shingle_sets.selectExpr("node AS centre", "shingles AS own"),
        ["centre"],
    )
    return materialize(pairs.mapInArrow(verify_batches, _LINK_SCHEMA))


def _build_residual_tiles(
    members: DataFrame,
    components: StagedTable,
    shingle_sets: DataFrame,
    minhash: MinHash,
) -> StagedTable:
    """Build tiles of the members whose sketches allow a link that the first pass missed."""
    non_centres = members.filter("size > 2 AND node != centre")
    non_centres = non_centres.join(
        broadcast_if_small(components), "node", "left"
    ).selectExpr(
        "bucket", "band", "node", "n_shingles", "nvl(component, node) AS component"
    )
    max_weight = _SHINGLES_PER_ROW * rows_per_task(members.sparkSession)
    buckets = summarise(
        summarise(non_centres, ["bucket", "component"], weight=f"sum({_WEIGHT})"),
        ["bucket"],
        largest="max_by(component, weight)",
        n_left=f"ceil((sum(weight) - max(weight)) / {max_weight})",
        n_right=f"ceil(sum(weight) / {max_weight})",
    )
    mixed_buckets = materialize(buckets.filter("n_left > 0"))
    if not mixed_buckets.count:
        return mixed_buckets
    rows = skew_safe_join(non_centres, broadcast_if_small(mixed_buckets), ["bucket"])
    rows = rows.selectExpr("* EXCEPT (largest)", "component = largest AS in_largest")
    tiled = materialize(assign_tiles(rows.filter("NOT in_largest"), rows, "node"))
    columns = tiled.rows.columns

    def filter_candidates(tile: pa.Table):
        is_candidate = np.zeros(len(tile), bool)
        for centre, candidates in _Tile(tile, minhash).stars():
            is_candidate[centre] = is_candidate[candidates] = True
        return tile.select(columns).filter(is_candidate).to_batches()

    with_sketches = repartition_by_tile(
        skew_safe_join(
            broadcast_if_small(tiled), shingle_sets.drop("shingles"), ["node"]
        ),
        "bucket",
    )
    schema = ", ".join(map(" ".join, tiled.rows.dtypes))
    residual_tiles = materialize(
        apply_per_group(with_sketches, ["bucket", "tile"], filter_candidates, schema)
    )
    discard(mixed_buckets, tiled)
    return residual_tiles


def _verify_tile_links(
    tiled: StagedTable, shingle_sets: DataFrame, minhash: MinHash
) -> StagedTable:
    """Return the links within each tile whose full shingle sets meet the similarity threshold."""

    def verify_tile(tile: pa.Table):
        if links := list(_Tile(tile, minhash).links(tile["shingles"].combine_chunks())):
            yield _pairs_to_links(links)

    with_shingles = repartition_by_tile(
        skew_safe_join(broadcast_if_small(tiled), shingle_sets, ["node"]), "bucket"
    )
    return materialize(
        apply_per_group(with_shingles, ["bucket", "tile"], verify_tile, _LINK_SCHEMA)
    )


class _Tile:
    """A block of comparisons between centres (left side) and other bucket members (right side)."""

    def __init__(self, rows: pa.Table, minhash: MinHash):
        self._minhash = minhash
        self._band = rows["band"][0].as_py()
        self._nodes = rows["node"].to_numpy()
        self._sizes = rows["n_shingles"].to_numpy()
        self._components = rows["component"].to_numpy().copy()
        self._is_centre = rows["is_left"].to_numpy()
        self._in_largest = rows["in_largest"].to_numpy()
        self._signatures = flatten_to_bytes(rows["signature"].combine_chunks())[
            0
        ].reshape(len(rows), -1)
        parity, byte_offsets = flatten_to_bytes(rows["parity"].combine_chunks())
        self._parity = parity.copy().view(np.uint64)
        self._parity_bounds = byte_offsets // 8
        self._folded = {}

    def _parities(self, width: int) -> np.ndarray:
        """Return the parity sketches XOR-folded to `width` words; narrower ones are left as zeros."""
        if width not in self._folded:
            widths = np.diff(self._parity_bounds)
            folded = np.zeros((len(widths), width), np.uint64)
            for indices in (
                np.flatnonzero(widths == w) for w in distinct(widths[widths >= width])
            ):
                words = self._parity[
                    ranges(self._parity_bounds[indices], widths[indices])
                ]
                folded[indices] = np.bitwise_xor.reduce(
                    words.reshape(len(indices), -1, width), axis=1
                )
            self._folded[width] = folded
        return self._folded[width]

    def stars(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each centre with the nodes in other components that pass the size and parity filters.

        Each pair is considered in one direction only, and only in the first band where it collides.
        """
        minhash = self._minhash
        right_indices = np.flatnonzero(~self._is_centre)
        nodes = self._nodes[right_indices]
        sizes = self._sizes[right_indices]
        in_largest = self._in_largest[right_indices]
        for centre in np.flatnonzero(self._is_centre):
            size = self._sizes[centre]
            candidates = right_indices[
                (self._components[right_indices] != self._components[centre])
                & (in_largest | (nodes > self._nodes[centre]))
                & (
                    100 * np.minimum(sizes, size)
                    >= minhash.percent * np.maximum(sizes, size)
                )
            ]
            folded = self._parities(int(parity_width(size * minhash.percent // 100)))
            hamming_distances = np.bitwise_count(
                folded[candidates] ^ folded[centre]
            ).sum(axis=1, dtype=int)
            max_overlaps = (size + self._sizes[candidates] - hamming_distances) // 2
            if (
                may_link := minhash.links(max_overlaps, size, self._sizes[candidates])
            ).any():
                bin_matches = (
                    self._signatures[candidates[may_link]] == self._signatures[centre]
                )
                matches_by_band = bin_matches.reshape(-1, minhash.bands, minhash.rows)
                in_earlier_band = (
                    matches_by_band[:, : self._band].all(axis=2).any(axis=1)
                )
                if not in_earlier_band.all():
                    yield centre, candidates[may_link][~in_earlier_band]

    def links(self, packed_sets: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield one verified link for each pair of components that gets merged."""
        data, byte_offsets = flatten_to_bytes(packed_sets)
        shingles = data.copy().view(np.uint64)
        starts = byte_offsets // shingles.itemsize
        for centre, candidates in self.stars():
            centre_set = shingles[starts[centre] : starts[centre + 1]]
            sizes = self._sizes[candidates]
            overlaps = intersection_sizes(
                centre_set,
                shingles[ranges(starts[candidates], sizes)],
                sizes_to_offsets(sizes),
            )
            linked = candidates[self._minhash.links(overlaps, len(centre_set), sizes)]
            merged_components, first_indices = np.unique(
                self._components[linked], return_index=True
            )
            self._components[np.isin(self._components, merged_components)] = (
                self._components[centre]
            )
            for node in self._nodes[linked[first_indices]]:
                yield self._nodes[centre], node
