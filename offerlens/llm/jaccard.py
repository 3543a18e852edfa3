"""Exact Jaccard self-join on word shingles, using count-vector R-trees.

A document's shingle set holds its distinct ``width``-word n-grams, ASCII lower-cased, as 64-bit
hashes. A shorter text has one shingle; a text without words has none and matches nothing.

A corpus-wide tree would not fit in one task, so the sets are partitioned into *cells* of bounded
size. Each cell indexes its sets in a :class:`CountTree` and verifies the resulting candidate pairs.

1. Deduplicate identical sets and prune sets with too many unique shingles to have a match.
2. Partition the rest by one of their more frequent shingles, which co-locates most similar pairs.
3. Apply prefix filtering: similar sets share one of their rarest shingles (Xiao et al., 2008). When
   such a shingle spans cells, its sets probe the other cells' trees, so no pair is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.arrays import (
    make_list_array,
    map_text_batches,
    find_run_starts,
    make_struct_array,
    split_words,
)
from offerlens.llm.components import connected_components
from offerlens.llm.count_tree import CountTree, is_similar, intersection_size
from offerlens.llm.frames import (
    assign_row_keys,
    join_with_prefilter,
    stored,
    materialize_with_cleanup,
    exclude_keys,
)
from offerlens.operators.relational import lookup

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LINKS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("a", "b", "n_common", "n_union")]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match at a Jaccard similarity of at least ``percent`` on ``width``-word shingles.

    ``cell_shingles`` is the target tree size. It affects the query plan but never the result.
    """

    percent: int = 75
    width: int = 5
    cell_shingles: int = 1 << 17

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1 or self.cell_shingles < 1:
            raise ValueError(
                "percent must be 1 to 100, width and cell_shingles positive"
            )


class SimilarityJoinResult(NamedTuple):
    """``members``: doc_id, n_shingles and class_id (the first document with the same shingle set).

    ``links``: class_a, class_b, n_common and n_union, with one row per similar pair of classes.
    """

    members: DataFrame
    links: DataFrame


def find_similar_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's doc_id, n_shingles and component_id (its connected component's lowest id).

    A null or empty text forms a singleton component. Duplicate rows are preserved, and a component
    containing only null ids has a null id. Pairs already known to be connected are skipped, so the
    cost of a near-duplicate group scales with its size rather than its number of pairs.
    """
    members = materialize_with_cleanup(
        lambda: _assign_components(assign_row_keys(docs), config)
    )
    component_ids = members.select(
        F.col("key").alias("component"), F.col("doc_id").alias("component_id")
    )
    members_with_ids = members.join(component_ids, "component")
    return members_with_ids.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each group from :func:`find_similar_groups`, with all its columns."""
    keyed_docs = assign_row_keys(docs)
    members = materialize_with_cleanup(lambda: _assign_components(keyed_docs, config))
    return exclude_keys(keyed_docs, members.filter(F.col("key") != F.col("component")))


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Return all similar pairs of distinct sets. Output is quadratic in near-duplicate group size."""
    keyed_docs = assign_row_keys(docs)
    members = _group_identical_sets(keyed_docs, config)
    cells = _CellPartitioning(_get_candidate_sets(keyed_docs, members, config), config)
    links = cells.links_within().union(cells.links_across()).distinct()
    for side in "ab":
        side_ids = members.select(
            F.col("key").alias(side), F.col("doc_id").alias(f"class_{side}")
        )
        links = links.join(side_ids, side)
    class_ids = members.select(
        F.col("key").alias("first"), F.col("doc_id").alias("class_id")
    )
    members_with_ids = members.join(class_ids, "first").withColumnRenamed(
        "size", "n_shingles"
    )
    return SimilarityJoinResult(
        members_with_ids.select("doc_id", "n_shingles", "class_id"),
        links.select("class_a", "class_b", "n_common", "n_union"),
    )


def _assign_components(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    members = _group_identical_sets(keyed_docs, config)
    cells = _CellPartitioning(_get_candidate_sets(keyed_docs, members, config), config)
    partial_components = connected_components(cells.links_within(spanning=True))
    links = (
        cells.links_across(partial_components)
        .select("a", "b")
        .union(partial_components)
    )
    components = connected_components(links).withColumnRenamed("key", "first")
    joined = members.join(components, "first", "left")
    return joined.withColumn("component", F.coalesce("component", "first"))


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_pylist()
    word_counts = np.bincount(words.owners, minlength=len(texts))
    # Zero padding stops shingles from crossing texts and completes a short text's only shingle.
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = word_hashes[
        words.codes
    ]
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles += padded[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    starts = np.cumsum(word_counts + width) - word_counts - width
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:end].view(np.int64)) for start, end in zip(starts, ends)
    )
    return [hashes[find_run_starts(hashes)] for hashes in sorted_shingles]


def _shingle_prefix(width: int, percent: int = 100) -> Column:
    """Return the lowest ``percent`` of a keyed row's shingle hashes, rounding the count up."""

    def compute_prefixes(texts: pa.Array) -> pa.Array:
        prefixes = [
            hashes[: (len(hashes) * percent + 99) // 100]
            for hashes in _compute_shingle_sets(texts, width)
        ]
        return make_list_array(
            [len(prefix) for prefix in prefixes], np.concatenate(prefixes)
        )

    return map_text_batches(compute_prefixes, F.col("row.text"), "array<bigint>")


def _group_identical_sets(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, doc_id, set ``size`` and ``first`` key with the same non-empty set."""

    def fingerprint_sets(texts: pa.Array) -> pa.Array:
        sets = _compute_shingle_sets(texts, config.width)
        return make_struct_array(
            size=list(map(len, sets)), digest=list(map(xxhash.xxh3_128_digest, sets))
        )

    fingerprint = map_text_batches(
        fingerprint_sets, F.col("row.text"), "size bigint, digest binary"
    )
    fingerprints = keyed_docs.select("key", "row.doc_id", fingerprint.alias("set"))
    fingerprints = stored(fingerprints.select("key", "doc_id", "set.*"))
    first_keys = (
        fingerprints.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.min("key").alias("first"))
    )
    joined = lookup(fingerprints, first_keys, "digest", "left")
    return stored(
        joined.select(
            "key", "doc_id", "size", F.coalesce("first", "key").alias("first")
        )
    )


def _get_candidate_sets(
    keyed_docs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``shingles`` of each class, pruning classes that provably have no match.

    At most ``100 - percent`` percent of a set's shingles are missing from a similar set. If every
    set's prefix (lowest hashes first) covers that share plus a margin, the two prefixes overlap by
    at least the margin. Finding shingles unique to one prefix takes one aggregation and no join.
    """
    margin = min(10, config.percent)
    prefix_percent = 100 - config.percent + margin
    prefixes = keyed_docs.select(
        "key", _shingle_prefix(config.width, prefix_percent).alias("shingles")
    )
    by_shingle = prefixes.select("key", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    singletons = by_shingle.agg(
        F.min("key").alias("key"), F.count("*").alias("n")
    ).filter("n = 1")
    singleton_counts = singletons.groupBy("key").agg(F.count("*").alias("alone"))
    n_shared = F.expr(f"(size * {prefix_percent} + 99) div 100") - F.coalesce(
        "alone", F.lit(0)
    )
    classes = members.filter((F.col("key") == F.col("first")) & (F.col("size") > 0))
    candidates = classes.join(singleton_counts, "key", "left").filter(
        100 * n_shared >= margin * F.col("size")
    )
    candidate_docs = join_with_prefilter(keyed_docs, stored(candidates.select("key")))
    return stored(
        candidate_docs.select("key", _shingle_prefix(config.width).alias("shingles"))
    )


class _CellPartitioning:
    """Two independent partitionings (layers) of the shingle sets into cells.

    A near-duplicate group too large for one cell is split differently in each layer, so links
    within cells are enough to connect it.
    """

    def __init__(self, sets: DataFrame, config: SimilarityConfig) -> None:
        self._sets = sets
        self._percent = config.percent
        self._routes = stored(self._route(config.cell_shingles))
        self._places = stored(self._place())

    def links_within(self, spanning: bool = False) -> DataFrame:
        """Return all links within first-layer cells, or only ``spanning`` links for both layers."""
        assignments = (
            self._places if spanning else self._places.filter(F.col("layer") == 0)
        )
        self_join_cols = {
            "shift": F.col("layer"),
            "indexed": F.lit(True),
            "asks": F.lit(True),
        }
        return self._search(
            assignments.withColumns({**self_join_cols, "component": F.col("key")}),
            spanning,
        )

    def links_across(self, components: DataFrame | None = None) -> DataFrame:
        """Return all links between first-layer cells, or just enough to merge ``components``."""
        postings = stored(self._unsettled_holders(components))
        # The smaller set of a similar pair has reach >= size, so skip pairs where neither does.
        is_core = F.col("reach") >= F.col("size")
        target_cells = postings.groupBy(
            "shingle", is_core.alias("core"), F.col("cell").alias("host")
        ).agg(
            F.min("size").alias("host_size"),
            F.max("reach").alias("host_reach"),
            F.when(F.min("component") == F.max("component"), F.min("component")).alias(
                "only"
            ),
        )
        probe_postings = postings.filter(
            F.col("component") != F.col("largest")
        ).withColumn(
            "core",
            F.explode(F.when(is_core, F.lit([True, False])).otherwise(F.lit([True]))),
        )
        candidates = lookup(probe_postings, target_cells, ["shingle", "core"]).filter(
            (F.col("host") != F.col("cell"))
            & ~F.col("component").eqNullSafe(F.col("only"))
            & (F.col("reach") >= F.col("host_size"))
            & (F.col("host_reach") >= F.col("size"))
        )
        probe_side = candidates.select(
            "key", "component", F.col("host").alias("cell"), "load"
        )
        build_side = postings.select("key", "component", "cell").distinct()
        assignments = _salt_cells(stored(probe_side.distinct()), build_side)
        return self._search(stored(assignments), spanning=components is not None)

    def _route(self, cell_shingles: int) -> DataFrame:
        """Compute each set's two partition keys (``homes``), cell share (``load``) and ``rare`` shingles.

        A rare shingle's ``reach`` is the maximum size of a similar set sharing no rarer shingle.
        """
        postings = self._sets.select(
            "key",
            F.size("shingles").cast("bigint").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        shared_shingles = postings.groupBy("shingle").count().filter(F.col("count") > 1)
        frequency_window = Window.partitionBy("key").orderBy(F.desc("count"), "shingle")
        ranked = lookup(postings, shared_shingles, "shingle").withColumn(
            "rank", F.row_number().over(frequency_window).cast("bigint")
        )
        min_overlap = F.expr(f"(size * {self._percent} + 99) div 100")
        max_match_size = F.expr(
            f"rank * {100 + self._percent} div {self._percent} - size"
        ).alias("reach")
        partition_keys = [
            F.max(
                F.when(
                    F.col("rank") <= min_overlap, F.xxhash64("shingle", F.lit(layer))
                )
            )
            for layer in range(2)
        ]
        rare_shingles = F.collect_list(
            F.when(F.col("rank") >= min_overlap, F.struct("shingle", max_match_size))
        )
        by_set = ranked.groupBy("key", "size")
        routes = by_set.agg(
            F.array(partition_keys).alias("homes"), rare_shingles.alias("rare")
        )
        load = F.least(
            F.greatest(F.col("size") / cell_shingles, F.lit(1 / 512)), F.lit(1 / 8)
        )
        return routes.filter(F.size("rare") > 0).withColumn("load", load)

    def _place(self) -> DataFrame:
        """Assign each set a ``cell`` per ``layer``, salting skewed partition keys across cells."""
        n_cells = self._routes.agg(F.ceil(F.sum("load"))).first()[0] or 1
        partition_keys = self._routes.select(
            "key", "load", F.posexplode("homes").alias("layer", "home")
        )
        salt_counts = partition_keys.groupBy("home").agg(
            F.ceil(F.sum("load")).alias("salts")
        )
        salt = F.pmod(F.xxhash64("key", "layer"), F.col("salts"))
        cell = F.pmod(F.xxhash64("home", salt), F.lit(n_cells))
        return lookup(partition_keys, salt_counts, "home").select(
            "key", "layer", cell.alias("cell")
        )

    def _unsettled_holders(self, components: DataFrame | None) -> DataFrame:
        """Return the postings of rare shingles that span multiple cells and components.

        Each row includes its shingle's ``largest`` component. Any cross-component pair has a set
        outside that component, so only those sets need to probe other cells.
        """
        sets = self._routes.join(self._places.filter(F.col("layer") == 0), "key")
        if components is None:
            sets = sets.withColumn("component", F.col("key"))
        else:
            sets = sets.join(components, "key", "left")
            sets = sets.withColumn("component", F.coalesce("component", "key"))
        postings = stored(
            sets.select("key", "size", "load", "cell", "component", F.inline("rare"))
        )
        component_stats = postings.groupBy("shingle", "component").agg(
            F.count("*").alias("n"),
            F.min("cell").alias("low"),
            F.max("cell").alias("high"),
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            F.max_by("component", F.struct("n", "component")).alias("largest"),
            ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("unsettled"),
        )
        return lookup(
            postings, shingle_stats.filter("unsettled").drop("unsettled"), "shingle"
        )

    def _search(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        percent = self._percent
        cells = join_with_prefilter(self._sets, assignments).groupBy("cell", "shift")
        return cells.applyInArrow(
            lambda cell: _find_links_in_cell(cell, percent, spanning),
            "a bigint, b bigint, n_common bigint, n_union bigint",
        )


def _salt_cells(probe_side: DataFrame, build_side: DataFrame) -> DataFrame:
    """Salt each cell's probe side into cell-sized buckets and replicate its build side to each."""
    salt_counts = probe_side.groupBy("cell").agg(F.ceil(F.sum("load")).alias("shifts"))

    def add_salt(sets: DataFrame, salt: Column, is_probe: bool) -> DataFrame:
        role_cols = F.lit(not is_probe).alias("indexed"), F.lit(is_probe).alias("asks")
        joined = lookup(sets, salt_counts, "cell")
        return joined.select(
            "key", "component", "cell", salt.alias("shift"), *role_cols
        )

    probe_salt = F.pmod(F.xxhash64("key"), F.col("shifts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("shifts") - 1))
    return add_salt(probe_side, probe_salt, True).union(
        add_salt(build_side, all_salts, False)
    )


def _find_links_in_cell(cell: pa.Table, percent: int, spanning: bool) -> pa.Table:
    """Find similar pairs using one cell's tree. ``spanning`` skips already connected pairs."""
    cell = cell.sort_by("key")
    keys = cell["key"].to_numpy()
    components = cell["component"].to_numpy().copy()
    sets = [shingles.values.to_numpy() for shingles in cell["shingles"]]
    is_indexed = cell["indexed"].to_numpy()
    build_rows = np.flatnonzero(is_indexed)
    probe_rows = np.flatnonzero(cell["asks"].to_numpy())
    tree = CountTree([sets[row] for row in build_rows])
    candidates = dict(tree.candidates([sets[row] for row in probe_rows], percent))
    links = []
    for entry in sorted(candidates):
        left = build_rows[entry]
        right_rows = probe_rows[candidates[entry]]
        right_rows = right_rows[(right_rows > left) | ~is_indexed[right_rows]]
        for right in right_rows[components[right_rows] != components[left]]:
            if components[right] == components[left]:
                continue
            n_common = intersection_size(sets[left], sets[right])
            total_size = len(sets[left]) + len(sets[right])
            if is_similar(n_common, total_size, percent):
                links.append(
                    (*sorted(keys[[left, right]]), n_common, total_size - n_common)
                )
                if spanning:
                    components[components == components[right]] = components[left]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, len(_LINKS_SCHEMA)).T),
        schema=_LINKS_SCHEMA,
    )
