"""Near-duplicate document detection with b-bit MinHash.

1. Sketch each text without shuffling it. Texts with identical shingle sets become one *node*.
2. Group nodes with the same band key into an LSH *bucket*. Full shingle sets are materialized only
   for nodes that share a bucket.
3. Compare each bucket member with the bucket's representative, its *leader*. This takes linear time
   and resolves a group of near-identical copies of any size.
4. If a bucket still contains several components, compare them with each other in *tiles* of
   bounded size. Buckets are never capped, and tasks return spanning edges rather than all pairs.
"""

import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuslake.llm.columns import (
    lookup_as_struct,
    row_key,
    text_or_empty,
    with_struct_fields,
    with_result_columns,
)
from locuslake.llm.minhash import Member, MinHasher
from locuslake.llm.tasks import (
    to_arrow_schema,
    rows_to_batches,
    map_texts,
    batches_to_rows,
)
from locuslake.operators.graphs import connected_components
from locuslake.operators.joins import lookup, salted_join
from locuslake.operators.names import unique_column_name
from locuslake.runtime.workspace import materialize

# A tile has one or two blocks of roughly BLOCK_WEIGHT each. A member's weight is its shingle count
# plus MEMBER_WEIGHT, which bounds both the memory use and the number of comparisons per tile.
BLOCK_WEIGHT = 1_000_000
MEMBER_WEIGHT = 1_000

BUCKET_KEY = ["band", "bucket"]
SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, signature binary"
)


def _blocks(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_WEIGHT)


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with a representative ``document``."""
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "bands", "signature")
        .agg(
            F.min("document").alias("document"),
            F.min("document.id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_bucket_followers(nodes: DataFrame) -> DataFrame:
    """Return the followers (non-leader members) of every bucket with more than one node.

    A bucket's leader is the member with the largest total bucket size. Among edited copies this is
    the original, which is more similar to each copy than the copies are to one another.
    """
    members = nodes.select(
        "node",
        (F.col("n_shingles") + MEMBER_WEIGHT).alias("weight"),
        F.posexplode("bands").alias(*BUCKET_KEY),
    )
    buckets = members.groupBy(BUCKET_KEY).agg(
        F.count("*").alias("size"), _blocks(F.sum("weight")).alias("blocks")
    )
    candidates = materialize(
        lookup(members, buckets.filter("size > 1"), BUCKET_KEY, "inner")
    )
    leaders = (
        candidates.withColumn("reach", F.sum("size").over(Window.partitionBy("node")))
        .groupBy(BUCKET_KEY)
        .agg(F.max(F.struct("reach", "node"))["node"].alias("leader"))
    )
    return lookup(candidates, leaders, BUCKET_KEY, "inner").filter("node <> leader")


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, followers: DataFrame, hasher: MinHasher
) -> DataFrame:
    def sketch_with_shingles(text: bytes) -> tuple:
        return *hasher.sketch(text), hasher.shingles(text).tobytes()

    candidate_nodes = followers.select(
        F.explode(F.array("node", "leader")).alias("node")
    ).distinct()
    candidate_docs = nodes.join(candidate_nodes, "node").select("document", "node")
    candidate_texts = (
        lookup(texts, candidate_docs, ["document"], "inner")
        .select("node", "text")
        .distinct()
    )
    sketch_col = map_texts(
        sketch_with_shingles, f"{SKETCH_SCHEMA}, shingles binary", F.col("text")
    )
    return with_struct_fields(candidate_texts, sketch_col).select(
        "node", "bands", "signature", "shingles"
    )


def _build_leader_tiles(followers: DataFrame) -> DataFrame:
    """Build tiles that pair a leader with a block of its followers from any band."""
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = followers.groupBy("leader", "node").agg(F.max("blocks").alias("blocks"))
    tile_members = pairs.select(
        F.array("leader", "blocks", block).alias("tile"),
        F.posexplode(F.array("leader", "node")).alias("side", "node"),
    )
    return tile_members.distinct().selectExpr("*", "0 AS band", "node AS component")


def _build_follower_tiles(followers: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of followers in the same bucket but different components.

    The bucket's largest component by weight gets dedicated blocks, which need not be compared with
    each other.
    """
    members = followers.join(components, "node", "left").select(
        *BUCKET_KEY,
        "node",
        "weight",
        F.coalesce("component", "node").alias("component"),
    )
    multi_component_buckets = (
        members.groupBy(*BUCKET_KEY, "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*BUCKET_KEY)
        .agg(
            F.max_by("component", "weight").alias("main"),
            _blocks(F.max("weight")).alias("main_blocks"),
            _blocks(F.sum("weight") - F.max("weight")).alias("other_blocks"),
        )
        .filter("other_blocks > 0")
    )
    in_main = F.col("component") == F.col("main")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    node_hash = F.hash("node")
    block = F.when(in_main, other_blocks + F.pmod(node_hash, main_blocks))
    n_partner_blocks = F.when(in_main, other_blocks).otherwise(
        other_blocks + main_blocks
    )
    return (
        lookup(members, multi_component_buckets, BUCKET_KEY, "inner")
        .withColumn("block", block.otherwise(F.pmod(node_hash, other_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1)))
        .selectExpr(
            "array(band, bucket, least(block, partner), greatest(block, partner)) AS tile",
            "int(block > partner) AS side",
            "node",
            "band",
            "component",
        )
    )


def _find_similarity_edges(
    tiles: DataFrame, shingle_sets: DataFrame, hasher: MinHasher
) -> DataFrame:
    edge_schema = "a bigint, b bigint"
    arrow_schema = to_arrow_schema(edge_schema)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for (_, band), rows in itertools.groupby(
            batches_to_rows(batches, "shingles"), itemgetter(0, 1)
        ):
            members = [Member(*row[2:]) for row in rows]
            if len(members) > 1:
                yield from hasher.links(members, band)

    # The shingle sets grow with the corpus, so use a sort-merge join to avoid broadcasting them.
    return (
        salted_join(tiles, shingle_sets.hint("merge"), ["node"], "inner")
        .select("tile", "band", *Member._fields)
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(
            lambda batches: rows_to_batches(find_edges(batches), arrow_schema),
            edge_schema,
        )
    )


def _assign_duplicate_groups(
    docs: DataFrame, hasher: MinHasher, key: str, text: str
) -> DataFrame:
    """Return each row's ``document`` key and ``n_shingles``, plus its ``group`` and the group's
    ``first_id`` if the row has duplicates."""
    texts = docs.select(
        row_key(key, text).alias("document"), text_or_empty(text).alias("text")
    )
    sketch_col = map_texts(hasher.sketch, SKETCH_SCHEMA, F.col("text"))
    sketches = materialize(with_struct_fields(texts, sketch_col).drop("text"))
    nodes = materialize(_build_nodes(sketches))
    followers = materialize(_find_bucket_followers(nodes))
    shingle_sets = materialize(_build_shingle_sets(texts, nodes, followers, hasher))

    leader_components = materialize(
        connected_components(
            _find_similarity_edges(_build_leader_tiles(followers), shingle_sets, hasher)
        )
    )
    follower_edges = _find_similarity_edges(
        _build_follower_tiles(followers, leader_components), shingle_sets, hasher
    )
    components = connected_components(follower_edges.union(leader_components))

    duplicate_nodes = (
        nodes.join(components, "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr("digest", "first_id", "coalesce(component, node) AS group")
    )
    first_ids = duplicate_nodes.groupBy("group").agg(
        F.min("first_id").alias("first_id")
    )
    groups = lookup(duplicate_nodes.drop("first_id"), first_ids, ["group"], "inner")
    return lookup(
        sketches.select("document", "n_shingles", "digest"), groups, ["digest"]
    )


def group_near_duplicates(
    docs: DataFrame,
    hasher: MinHasher | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near duplicates, returning only ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. Two documents are connected
    if their shingle sets meet the similarity threshold of ``hasher``, verified on the full sets.
    For each input row, ``component_id`` is the smallest id in its connected component, and ``kept``
    is true if that is the row's own id.

    A null or blank text has no shingles and matches nothing. Null ids sort last. Rows that share an
    id are grouped independently, each by its own text. A very long text has a higher weight, so its
    tiles have fewer members.
    """
    doc_id = F.col("document.id")
    component_id = F.coalesce("first_id", doc_id)
    return _assign_duplicate_groups(docs, hasher or MinHasher(), key, text).select(
        doc_id.alias(key),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    hasher: MinHasher | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`group_near_duplicates`.

    Exactly one row is kept even if that id or the whole row is duplicated. Rows with null or blank
    text are always kept.
    """
    grouped = _assign_duplicate_groups(docs, hasher or MinHasher(), key, text).filter(
        "group IS NOT NULL"
    )
    members = materialize(grouped.groupBy("group", "document").count())
    nulls_last = F.struct(F.isnull("document.id"), "document")
    canonical_docs = members.groupBy("group").agg(
        F.min(nulls_last)["document"].alias("keeper")
    )
    duplicates = (
        lookup(members, canonical_docs, ["group"], "inner")
        .filter("document <> keeper OR count > 1")
        .selectExpr("document", "document = keeper AS stays_once")
    )
    duplicates = materialize(duplicates)

    joined, duplicate_info = lookup_as_struct(docs, row_key(key, text), duplicates)
    unique_docs = with_result_columns(docs, joined.filter(duplicate_info.isNull()))
    if duplicates.filter("stays_once").isEmpty():
        return unique_docs
    dedup_key = unique_column_name(joined, "document")
    canonical_copies = joined.filter(duplicate_info["stays_once"]).withColumn(
        dedup_key, row_key(key, text)
    )
    return unique_docs.union(
        with_result_columns(docs, canonical_copies.dropDuplicates([dedup_key]))
    )
