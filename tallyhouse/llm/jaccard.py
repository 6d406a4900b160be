"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering of the resulting graph. Uses
adaptive prefix filtering (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).

Shingles are sorted by ascending frequency. Two sets with enough overlap must share a shingle in their prefixes;
if both prefixes are extended by ``level - 1``, they must share ``level`` shingles. Each document uses the level with
the lowest estimated cost, and a pair is verified only if its prefix match count reaches the lower of its two levels.

A near-duplicate cluster has quadratically many edges, but few are needed to connect it. Each document is therefore
first compared with the hub (the most typical document) of each of its prefix shingles. The full join then
considers only pairs that are still in different components, so no cluster is ever split.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.jobs import (
    KEY_COLUMNS,
    MEGABYTE,
    STEP_SETTINGS,
    with_document_key,
    checkpoint_reliably,
)
from tallyhouse.llm.shingles import shingle_corpus
from tallyhouse.operators.components import find_component_roots
from tallyhouse.session import temporarily

# Approximate amount of text that a task searches for shared shingles at a time.
SHARD_BYTES = 8 * MEGABYTE
MAX_LEVEL = 8
# Cost model: verifying this many shingles of a pair costs about as much as processing one matching prefix entry.
SHINGLES_PER_ENTRY = 10
# Number of salt buckets used when joining the posting list of a prefix shingle.
TILES = 64
# Length of each set's bitmap in 64-bit words. Every shingle flips one bit.
BITMAP_WORDS = 8

_CANDIDATE_COLUMNS = ("node", "size", "level", "reach", "shared", "bitmap")


@dataclass(frozen=True)
class JaccardThreshold:
    """Overlap bounds for a minimum Jaccard similarity, computed with exact integer arithmetic."""

    similarity: Fraction

    @classmethod
    def of(cls, similarity: float) -> Self:
        if not 0 < similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        return cls(Fraction(similarity).limit_denominator(10_000))

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set must share with a match of any size."""
        return _ceil_div(size * self.similarity.numerator, self.similarity.denominator)

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum number of shingles that two sets of the given sizes must share."""
        return _ceil_div(
            (size + other_size) * self.similarity.numerator,
            sum(self.similarity.as_integer_ratio()),
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Two documents match if the Jaccard similarity of their shingle sets (see ``shingle_sets``) is greater than or
    equal to ``similarity``. Null texts and texts without words match nothing. Duplicate rows match each other.
    Rows with a null id are matched normally, and have a null ``component_id`` only if every id in their
    component is null. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_groups(docs, similarity, shingle_words, shard_bytes)
    component_ids = checkpoint_reliably(
        members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(component_ids, "group").select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Keep the row with the minimum id in each group of ``near_duplicate_groups``, preserving all columns.

    Null ids sort last. Rows with the same id and text are deduplicated even if the text has no words, using the
    remaining columns as a tiebreaker.
    """
    members = _assign_groups(docs, similarity, shingle_words, shard_bytes)
    min_key = F.min(F.struct(F.col("doc_id").isNull(), *KEY_COLUMNS)).alias("first")
    retained_keys = checkpoint_reliably(
        members.groupBy("group")
        .agg(min_key)
        .select(*[f"first.{name}" for name in KEY_COLUMNS])
    )
    keyed_docs = with_document_key(docs, F.struct("*").alias("row")).select(
        *KEY_COLUMNS, "row"
    )
    # Spark also applies this window limit before the shuffle, and the join reuses that shuffle.
    dedup_window = Window.partitionBy(*KEY_COLUMNS).orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    deduplicated = keyed_docs.withColumn(
        "place", F.row_number().over(dedup_window)
    ).filter(F.col("place") == 1)
    return deduplicated.join(retained_keys, list(KEY_COLUMNS), "left_semi").select(
        "row.*"
    )


def similar_pairs(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each matching pair of distinct shingle sets once: ``doc_id``, the larger ``other_id`` and ``jaccard``.

    Documents with identical sets are represented by their minimum id. Pair counts grow quadratically with cluster
    size, so unless the pairs are needed, prefer ``near_duplicate_groups``, which handles edge cases the same way.
    """
    threshold = JaccardThreshold.of(similarity)
    _, nodes = _distinct_sets(docs, threshold, shingle_words, shard_bytes)
    edges = _all_links(nodes, threshold)
    ids = nodes.select("node", "doc_id")
    edges_with_ids = edges.join(ids, "node").join(
        ids.toDF("other", "other_id"), "other"
    )
    pair = F.sort_array(F.array("doc_id", "other_id"))
    return edges_with_ids.select(
        pair[0].alias("doc_id"), pair[1].alias("other_id"), "jaccard"
    )


def link_counts(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``representative_id`` in ``similar_pairs``, and ``n_links``.

    ``n_links`` is the number of other rows it matches. Identical sets are counted without generating pairs, but
    matching distinct sets costs the same as in ``similar_pairs``. A text without words is its own representative
    and has no matches. Other edge cases are handled as in ``near_duplicate_groups``.
    """
    threshold = JaccardThreshold.of(similarity)
    profiles, nodes = _distinct_sets(docs, threshold, shingle_words, shard_bytes)
    aggregations = (
        F.min("row").alias("node"),
        F.min("doc_id").alias("least_id"),
        F.count("*").alias("copies"),
    )
    sets = checkpoint_reliably(
        profiles.filter(F.col("size") > 0).groupBy("digest").agg(*aggregations)
    )
    symmetric_edges = F.stack(F.lit(2), "node", "other", "other", "node").alias(
        "end", "node"
    )
    neighbor_counts = (
        _all_links(nodes, threshold)
        .select(symmetric_edges)
        .join(sets, "node")
        .groupBy("end")
        .agg(F.sum("copies"))
    )
    set_counts = checkpoint_reliably(
        sets.join(neighbor_counts.toDF("node", "partners"), "node", "left").fillna(
            {"partners": 0}
        )
    )
    return profiles.join(set_counts, "digest", "left").select(
        "doc_id",
        F.coalesce("least_id", "doc_id").alias("representative_id"),
        F.coalesce(F.col("copies") - 1 + F.col("partners"), F.lit(0)).alias("n_links"),
    )


def _all_links(nodes: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return ``(node, other, jaccard)`` once per edge by running the join with each node in its own group."""
    sets = ordered_sets(nodes, threshold)
    entries = _prefix_entries(sets.withColumn("root", F.col("node")), threshold)
    return _verified(_matches_across_groups(entries, threshold), sets, threshold)


def _distinct_sets(
    docs: DataFrame, threshold: JaccardThreshold, width: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return a profile per row, and a node per distinct set with enough shared shingles to possibly match."""
    profiles, shared = shingle_corpus(docs, width, shard_bytes)
    representatives = profiles.groupBy("digest", "size").agg(
        F.min("doc_id").alias("doc_id"), F.min("row").alias("node")
    )
    nodes = shared.withColumnRenamed("row", "node").join(representatives, "node")
    return profiles, checkpoint_reliably(
        nodes.filter(F.size("shingles") >= threshold.least_overlap(F.col("size")))
    )


def _assign_groups(
    docs: DataFrame, similarity: float, shingle_words: int, shard_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id``, key columns, shingle set ``size`` and a ``group`` shared by connected rows."""
    threshold = JaccardThreshold.of(similarity)
    profiles, nodes = _distinct_sets(docs, threshold, shingle_words, shard_bytes)
    roots = checkpoint_reliably(
        _find_connected_components(ordered_sets(nodes, threshold), threshold)
        .join(nodes, "node")
        .select("digest", "root")
    )

    # Identify a group by its root, falling back to the set digest, or to the document key for a text without words.
    fallback_group = F.when(F.col("size") > 0, F.hex("digest")).otherwise(
        F.concat_ws("/", *KEY_COLUMNS)
    )
    group = F.coalesce(F.col("root").cast("string"), fallback_group)
    return checkpoint_reliably(
        profiles.join(roots, "digest", "left").select(
            "doc_id", *KEY_COLUMNS, "size", group.alias("group")
        )
    )


def ordered_sets(nodes: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return each candidate node's ``shingles`` in ascending frequency order, with its ``level`` and ``typicality``.

    Shingles unique to one node are dropped, since they would sort first and can never match.
    """
    postings = nodes.select("node", "size", F.explode("shingles").alias("shingle"))
    shingle_counts = checkpoint_reliably(
        postings.groupBy("shingle")
        .agg((F.count("*") - 1).alias("others"))
        .filter(F.col("others") > 0)
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("others", "shingle"))).alias(
        "ordered"
    )
    word_index = F.pmod(F.shiftright("shingle", 6), F.lit(BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    bitmap = F.array(
        *[
            F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0))
            for i in range(BITMAP_WORDS)
        ]
    )
    sets = (
        postings.join(shingle_counts, "shingle")
        .groupBy("node", "size")
        .agg(sorted_shingles, bitmap.alias("bitmap"))
    )
    size = F.col("size")
    match_counts = F.col("ordered.others")
    return checkpoint_reliably(
        sets.filter(F.size("ordered") >= threshold.least_overlap(size)).select(
            "node",
            "size",
            "bitmap",
            F.col("ordered.shingle").alias("shingles"),
            _choose_prefix_level(size, match_counts, threshold).alias("level"),
            (_array_sum(match_counts) / size).alias("typicality"),
        )
    )


def _choose_prefix_level(
    size: Column, match_counts: Column, threshold: JaccardThreshold
) -> Column:
    """Return the prefix level with the lowest estimated cost, assuming candidates of the same size.

    Every other node containing a prefix shingle adds one entry to process. A candidate needs ``level`` of those
    entries, which bounds the number of candidates to verify.
    """

    def estimate_cost(level: int) -> Column:
        prefix_length = F.greatest(
            F.size(match_counts) - threshold.overlap(size, size) + level, F.lit(0)
        )
        entry_count = _array_sum(F.slice(match_counts, 1, prefix_length))
        return entry_count + F.floor(entry_count / level) * size / SHINGLES_PER_ENTRY

    options = [
        F.struct(estimate_cost(level).alias("cost"), F.lit(level).alias("level"))
        for level in range(1, MAX_LEVEL + 1)
    ]
    return F.least(F.least(*options)["level"], threshold.least_overlap(size))


def _find_connected_components(
    sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return each node with the ``root`` of its connected component."""
    entries = _prefix_entries(sets, threshold)
    hub_roots = _find_component_roots(
        _verified(_matches_with_hubs(entries), sets, threshold), "node", "other"
    )
    entries = checkpoint_reliably(
        _prefix_entries(_with_root(sets, hub_roots), threshold)
    )
    cross_group_edges = _verified(
        _matches_across_groups(entries, threshold), sets, threshold
    )
    groups = _with_root(sets.select("node"), hub_roots).toDF("member", "node")
    contracted_edges = cross_group_edges.join(groups.toDF("node", "one"), "node").join(
        groups.toDF("other", "another"), "other"
    )
    return _with_root(
        groups, _find_component_roots(contracted_edges, "one", "another")
    ).select(F.col("member").alias("node"), "root")


def _find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    with temporarily(edges.sparkSession, STEP_SETTINGS):
        return find_component_roots(edges, src_col, dst_col)


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _prefix_entries(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return one row per prefix shingle. ``reach`` is the largest required overlap that keeps it in the prefix."""
    shared_count = F.col("shared")
    level = F.col("level")
    prefix = F.slice(
        "shingles", 1, shared_count - threshold.least_overlap(F.col("size")) + level
    )
    entries = sets.withColumn("shared", F.size("shingles")).select(
        "*", F.posexplode(prefix).alias("place", "shingle")
    )
    max_required_overlap = F.least(
        shared_count, shared_count - F.col("place") + level - 1
    )
    return entries.withColumn("reach", max_required_overlap).drop("shingles", "place")


def _matches_with_hubs(entries: DataFrame) -> DataFrame:
    """Join each prefix entry to its shingle's hub, the node with the highest ``typicality``, as ``other``."""
    hub = F.max(F.struct("typicality", *_CANDIDATE_COLUMNS)).alias("other")
    return entries.join(
        checkpoint_reliably(entries.groupBy("shingle").agg(hub)), "shingle"
    ).filter("node != other.node")


def _matches_across_groups(
    entries: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Join each prefix entry on its shingle to sets of equal or smaller size in other groups, as ``other``.

    A shingle's postings are bucketed into cells by set size and group. Entries are joined to cells first, so cells
    whose sets are too small or belong to the entry's own group are pruned without comparing their members.
    """
    size = F.col("size")
    cell_size = F.col("cell_size")
    postings = entries.filter(F.col("reach") >= threshold.overlap(size, size)).select(
        "shingle",
        size.alias("cell_size"),
        F.col("root").alias("cell_root"),
        F.pmod(F.hash("node"), F.lit(TILES)).alias("tile"),
        F.struct(*_CANDIDATE_COLUMNS).alias("other"),
    )
    cell_keys = ["shingle", "cell_size", "cell_root"]
    cells = postings.groupBy(*cell_keys).agg(
        F.max("other.reach").alias("cell_reach"), F.collect_set("tile").alias("tiles")
    )
    is_candidate_cell = (
        (F.col("root") != F.col("cell_root"))
        & (
            (cell_size < size)
            | ((cell_size == size) & (F.col("cell_root") < F.col("root")))
        )
        & (F.least("reach", "cell_reach") >= threshold.overlap(size, cell_size))
    )
    probes = (
        entries.join(checkpoint_reliably(cells), "shingle")
        .filter(is_candidate_cell)
        .withColumn("tile", F.explode("tiles"))
    )
    return probes.join(postings, [*cell_keys, "tile"])


def _verified(
    matches: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``(node, other, jaccard)`` for pairs that pass the prefix filter and meet the similarity threshold.

    Each differing bit in two bitmaps implies a shingle found in only one set (Sandes, Teodoro and Melo, "Bitmap
    Filter", 2017). This bounds the overlap and prunes most below-threshold variants of a text inside the join.
    """
    hamming_distance = sum(
        F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("other.bitmap")[i]))
        for i in range(BITMAP_WORDS)
    )
    max_overlap = (F.col("shared") + F.col("other.shared") - hamming_distance) / 2
    pairs = matches.select(
        "node",
        F.col("other.node").alias("other"),
        (F.col("size") + F.col("other.size")).alias("sizes"),
        threshold.overlap(F.col("size"), F.col("other.size")).alias("overlap"),
        F.least("level", "other.level").alias("level"),
        F.least("reach", "other.reach", max_overlap).alias("reach"),
    )
    match_counts = (
        pairs.filter("reach >= overlap")
        .groupBy("node", "other", "sizes", "overlap", "level")
        .count()
    )
    shingles = sets.select("node", "shingles")
    intersection_size = F.size(F.array_intersect("shingles", "other_shingles"))
    return (
        match_counts.filter(F.col("count") >= F.col("level"))
        .join(shingles, "node")
        .join(shingles.toDF("other", "other_shingles"), "other")
        .filter(intersection_size >= F.col("overlap"))
        .select(
            "node",
            "other",
            (intersection_size / (F.col("sizes") - intersection_size)).alias("jaccard"),
        )
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + divisor - 1, F.lit(divisor))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
