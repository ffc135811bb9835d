"""All-pairs Jaccard similarity self-join on word shingles, without materializing the pairs.

1. Documents with identical shingle sets are deduplicated into one set with a copy count.
2. Every prefix shingle has a posting list of sets. Lists with the same minimum id form a candidate
   group, so a set is shuffled to a few groups rather than once per shingle.
3. In an oversized group, sets close to the group's consensus form a cluster (``family``). By the
   triangle inequality they are all linked, so their links are counted without pairwise comparison.
   If counts are not requested, the cluster also includes every set linked to its center.
4. Groups are partitioned into blocks. Each block pair (a tile) is joined by set-relation skipping.
5. Tiles return spanning edges and link counts, and the edges are merged into connected components.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablewright.functions.columns import named
from tablewright.llm.batches import list_array, with_computed_columns
from tablewright.llm.grouping import (
    look_up,
    look_up_small,
    shuffle_partitions,
    with_group_aggregates,
)
from tablewright.llm.jaccard.components import connected_components
from tablewright.llm.jaccard.prefixes import compute_set_stats, find_shared_prefixes
from tablewright.llm.jaccard.shingles import SimilarityConfig, shingle_sets
from tablewright.llm.jaccard.skipping import TILE_RESULT, join_tile
from tablewright.storage import materialize, scoped

BLOCK_SETS = 1024
BLOCK_SHINGLES = 500_000
"""Approximate limits on the sets and shingles per block. A tile holds two blocks."""
BROADCAST_IDS = 2_000_000
"""Maximum number of ids to broadcast; above this, a shuffle hash join is used."""


@scoped
def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    count_links: bool = True,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's integer key, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest key in the document's connected component, and ``n_links`` is
    the number of other documents directly linked to it. There are no false negatives; shingles are
    compared by 64-bit hashes.

    If ``count_links`` is false, ``n_links`` is omitted. The components are unchanged, and large
    clusters of near-duplicates can skip pairwise comparison.

    A text shorter than the shingle width yields one shingle. Null, empty and blank texts have no
    shingles or links. Rows are deduplicated by key, keeping the first text in code point order,
    and rows with a null key are dropped.
    """
    docs = _deduplicate_by_key(docs, key, text)
    set_stats, common_shingles = compute_set_stats(docs, similarity.shingle_words)
    doc_id = col("doc_id")
    set_stats = materialize(
        with_group_aggregates(
            set_stats, "digest", doc_id, original=F.min(doc_id), copies=count("*")
        )
    )
    sets = set_stats.filter((doc_id == col("original")) & (col("size") > 0))

    groups = _find_candidate_groups(
        find_shared_prefixes(docs, sets, common_shingles, similarity), similarity
    )
    members = groups.join(sets.select("doc_id", "copies"), "doc_id")
    links = _compute_links(
        _with_shingles(members, docs, similarity), similarity, count_links
    )

    roots = connected_components(links.select("doc_id", "linked_to")).toDF(
        "doc_id", "root"
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    joined = look_up(
        set_stats, col("original"), link_counts.join(roots, "doc_id", "left"), doc_id
    )
    is_empty = col("size") == 0
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    result = joined.select(
        doc_id.alias(key),
        col("size").alias("n_shingles"),
        when(is_empty, doc_id)
        .otherwise(coalesce("root", "original"))
        .alias("component_id"),
        when(is_empty, 0).otherwise(n_links).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


@scoped
def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each component found by :func:`jaccard_join`.

    Rows with a null key belong to no component and are always kept.
    """
    if _has_duplicate_keys(docs, key):
        row = struct(*map(named, docs.columns))
        first_row = min_by(row, struct(named(text).isNull(), named(text), to_json(row)))
        grouped = docs.filter(named(key).isNotNull()).groupBy(named(key).alias("key"))
        docs = (
            grouped.agg(first_row.alias("row"))
            .select("row.*")
            .union(docs.filter(named(key).isNull()))
        )
    components = jaccard_join(docs, similarity, count_links=False, key=key, text=text)
    duplicate_ids = components.filter(named(key) != col("component_id")).select(
        named(key)
    )
    deduplicated = docs.join(
        _with_join_hint(materialize(duplicate_ids)), key, "left_anti"
    )
    return deduplicated.select(*map(named, docs.columns))


def _has_duplicate_keys(docs: DataFrame, key: str) -> bool:
    return docs.agg(count(named(key)) > count_distinct(named(key))).first()[0]


def _deduplicate_by_key(docs: DataFrame, key: str, text: str) -> DataFrame:
    keyed = docs.select(named(key).cast("long"), named(text)).toDF("doc_id", "text")
    keyed = keyed.filter(col("doc_id").isNotNull())
    if _has_duplicate_keys(keyed, "doc_id"):
        return materialize(keyed.groupBy("doc_id").agg(F.min("text").alias("text")))
    return keyed


def _with_join_hint(ids: DataFrame) -> DataFrame:
    return broadcast(ids) if ids.count() <= BROADCAST_IDS else ids.hint("shuffle_hash")


@scoped
def _find_candidate_groups(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``groups`` of each set that may have a match, identified by their minimum ids."""
    size, percent = col("size"), similarity.percent

    def passes_position_filter(other_size: Column) -> Column:
        return (size - col("position")) * (100 + percent) >= (
            size + other_size
        ) * percent

    # The smaller set of a pair must pass the position filter for a set of at least its own size.
    entries = with_group_aggregates(
        materialize(prefixes),
        "rank",
        col("doc_id"),
        group=F.min("doc_id"),
        last=F.max("doc_id"),
        smallest=F.min(when(passes_position_filter(size), size)),
    )
    candidates = entries.filter(
        (col("group") < col("last")) & passes_position_filter(col("smallest"))
    )
    groups = sort_array(collect_set("group")).alias("groups")
    return materialize(candidates.groupBy("doc_id", "size").agg(groups))


def _with_shingles(
    sets: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        return [list_array(*shingle_sets(texts, similarity.shingle_words))]

    candidate_docs = docs.join(
        _with_join_hint(sets.select("doc_id")), "doc_id", "left_semi"
    )
    shingled = with_computed_columns(
        candidate_docs, "text", compute_shingles, "shingles array<long>", consume=True
    )
    return materialize(shingled.join(sets.hint("shuffle_hash"), "doc_id"))


def _block_load() -> Column:
    """Return the block capacity a set uses, measured in shingles."""
    return greatest("size", lit(BLOCK_SHINGLES // BLOCK_SETS))


@scoped
def _compute_links(
    members: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return ``TILE_RESULT`` rows with spanning edges and, if requested, partial link counts."""
    clusters = _find_consensus_clusters(members, similarity, all_linked=count_links)
    totals = with_group_aggregates(
        clusters,
        "family",
        col("doc_id"),
        linked_to=F.min("doc_id"),
        total=F.sum("copies"),
    )
    cluster_links = totals.select("doc_id", "linked_to", col("total") - col("copies"))

    def process_tile(tile: pa.Table) -> pa.Table:
        return join_tile(tile, similarity.percent)

    block_assignments = _places(
        members.drop("shingles").join(clusters.drop("copies"), "doc_id", "left")
    )
    earlier_groups = F.filter("groups", lambda group: group < col("group")).alias(
        "earlier_groups"
    )
    tile_keys = ["group", "left", "right"]
    tile_links = (
        members.join(block_assignments.hint("shuffle_hash"), "doc_id")
        .withColumn("other", explode(sequence(lit(0), col("others") - 1)))
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
        .select(
            *tile_keys,
            "block",
            "doc_id",
            "size",
            "copies",
            "family",
            earlier_groups,
            "shingles",
        )
        # Fix the partition count: coalescing by byte size would ignore each tile's compute cost.
        .repartition(shuffle_partitions(members.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(process_tile, TILE_RESULT)
    )
    return materialize(tile_links.union(cluster_links))


@scoped
def _find_consensus_clusters(
    members: DataFrame, similarity: SimilarityConfig, all_linked: bool
) -> DataFrame:
    """Cluster sets within half the distance threshold of their largest oversized group's consensus.

    If ``all_linked`` is false, also include sets that are linked to the cluster's center.
    """
    doc_id = col("doc_id")
    cluster_id = col("family")
    memberships = members.select("doc_id", "size", explode("groups").alias("group"))
    largest_group = F.max(struct("load", "group"))["group"].alias("family")
    oversized_groups = materialize(
        with_group_aggregates(memberships, "group", doc_id, load=F.sum(_block_load()))
        .filter(col("load") > BLOCK_SHINGLES)
        .groupBy("doc_id")
        .agg(largest_group)
    )
    candidates = members.join(oversized_groups, "doc_id")
    if oversized_groups.isEmpty():
        return candidates.select("doc_id", "copies", "family").limit(0)

    candidates = materialize(candidates.drop("groups"))
    shingles = candidates.select(cluster_id, explode("shingles").alias("shingle"))
    set_counts = candidates.groupBy(cluster_id).agg(count("*").alias("voters"))
    # The consensus is bounded: majority shingles number fewer than twice the mean set size.
    consensus = materialize(
        look_up_small(
            shingles.groupBy(cluster_id, "shingle").count(),
            cluster_id,
            set_counts,
            col("shingle"),
        )
        .filter(2 * col("count") > col("voters"))
        .groupBy(cluster_id)
        .agg(collect_list("shingle").alias("consensus"))
    )
    overlap, total_size = _overlap_and_total_size("consensus")
    is_close = overlap * (300 + similarity.percent) >= total_size * (
        100 + similarity.percent
    )
    scored = materialize(
        look_up(candidates, cluster_id, consensus, doc_id)
        .withColumns({"is_close": is_close, "likeness": overlap / total_size})
        .fillna({"is_close": False, "likeness": 0.0})
        .select("doc_id", "copies", "family", "is_close", "likeness")
    )
    core = scored.filter("is_close").select("doc_id", "copies", "family")
    return (
        core
        if all_linked
        else core.union(_find_border_sets(candidates, scored, similarity))
    )


def _find_border_sets(
    candidates: DataFrame, scored: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return non-core sets linked to their cluster's center, the set nearest the consensus."""

    def filter_candidates(selected: DataFrame) -> DataFrame:
        return candidates.join(
            _with_join_hint(selected.select("doc_id")), "doc_id", "left_semi"
        )

    center_id = F.max(struct("is_close", "likeness", "doc_id"))["doc_id"].alias(
        "doc_id"
    )
    center_sets = filter_candidates(scored.groupBy("family").agg(center_id))
    centers = materialize(center_sets.select("family", col("shingles").alias("centre")))
    non_core = filter_candidates(scored.filter(~col("is_close")))
    overlap, total_size = _overlap_and_total_size("centre")
    is_linked = overlap * (100 + similarity.percent) >= total_size * similarity.percent
    linked = look_up(non_core, col("family"), centers, col("doc_id")).filter(is_linked)
    return materialize(linked.select("doc_id", "copies", "family"))


def _overlap_and_total_size(other_col: str) -> tuple[Column, Column]:
    """Return the intersection size of ``shingles`` and ``other_col``, and their summed sizes."""
    overlap = F.size(array_intersect("shingles", other_col)).cast("long")
    return overlap, col("size") + array_size(other_col)


def _places(members: DataFrame) -> DataFrame:
    """Assign each set a ``block`` per ``group``, to be joined with blocks 0 to ``others - 1``.

    The blocks of a group's largest cluster are numbered last and need no joins with each other.
    """
    memberships = members.select(
        "doc_id",
        "family",
        _block_load().alias("load"),
        explode("groups").alias("group"),
    )
    cluster_id, load = col("family"), col("load")
    main_cluster = F.max(when(cluster_id.isNotNull(), struct(load, cluster_id)))
    main_load = coalesce(main_cluster["load"], lit(0))
    layouts = (
        memberships.groupBy("group", cluster_id)
        .agg(F.sum(load).alias("load"))
        .groupBy("group")
        .agg(
            main_cluster["family"].alias("main_family"),
            ceil(main_load / BLOCK_SHINGLES).alias("main_blocks"),
            ceil((F.sum(load) - main_load) / BLOCK_SHINGLES).alias("loose_blocks"),
        )
    )
    other_blocks = col("loose_blocks")
    main_blocks = col("main_blocks")
    doc_hash = xxhash64("doc_id")
    in_main_cluster = cluster_id == col("main_family")
    return (
        look_up(memberships, col("group"), layouts, col("doc_id"))
        .filter(other_blocks > 0)
        .select(
            "doc_id",
            "family",
            "group",
            when(in_main_cluster, other_blocks + pmod(doc_hash, main_blocks))
            .otherwise(pmod(doc_hash, other_blocks))
            .alias("block"),
            when(in_main_cluster, other_blocks)
            .otherwise(other_blocks + main_blocks)
            .alias("others"),
        )
    )
