"""Compare distributed operators with brute-force results on data that spans multiple tasks."""

import math
import random
import statistics
from fractions import Fraction
from itertools import combinations, count, islice

import pytest
from pyspark.sql import functions as F

from locuslake.operators import intervals, joins, similarity
from locuslake.operators.graphs import connected_components, shortest_paths
from locuslake.operators.joins import lookup
from locuslake.operators.labels import LabelSet
from locuslake.operators.ranks import exact_median, with_cume_dist
from locuslake.plans.regulatory import dnase_state_overlap
from tests.helpers import assert_rows, executed_plan
from tests.odd_tables import write_landing_table

INTERVALS_SCHEMA = "chromosome string, start long, end long"


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small inputs span multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def random_intervals(seed, num_intervals, span, lengths):
    rng = random.Random(seed)
    starts = (rng.randrange(-span // 10, span) for _ in range(num_intervals))
    return [(rng.choice("12"), start, start + rng.choice(lengths)) for start in starts]


@pytest.mark.parametrize("bin_bits", [1, 10])
def test_overlap_join_finds_each_pair_once(spark, bin_bits):
    lengths = [0, 0, 1, 63, 64, 1024, 70_000, 10**13]
    full_range = ("1", -(2**63), 2**63 - 1)
    left = [*random_intervals(1, 120, 200_000, lengths), full_range, ("3", 1, 1)]
    right = [*random_intervals(2, 120, 200_000, lengths), full_range, *left[:10]]
    joined_df = intervals.overlap_join(
        spark.createDataFrame(left, INTERVALS_SCHEMA),
        spark.createDataFrame(right, INTERVALS_SCHEMA),
        bin_bits,
    )
    expected = [
        (chrom, start, end, other_start, other_end)
        for chrom, start, end in left
        for other_chrom, other_start, other_end in right
        if chrom == other_chrom and max(start, other_start) <= min(end, other_end)
    ]
    assert_rows(joined_df, expected)


@pytest.fixture
def joined_sides(monkeypatch):
    """Use 100-row blocks and record each join side's row count and maximum rows per key."""
    monkeypatch.setattr(joins, "BLOCK_ROWS", 100)
    side_stats = []
    original_in_blocks = joins.in_blocks

    def record_side_stats(*args):
        *sides, join_keys = original_in_blocks(*args)
        key_counts = (side_df.groupBy(join_keys).count() for side_df in sides)
        side_stats.extend(
            df.agg(F.sum("count"), F.max("count")).first() for df in key_counts
        )
        return *sides, join_keys

    monkeypatch.setattr(joins, "in_blocks", record_side_stats)
    return side_stats


@pytest.mark.parametrize(
    "order", [1, -1], ids=["long on the left", "long on the right"]
)
def test_long_interval_causes_no_skew_or_excess_replication(spark, joined_sides, order):
    long_interval_df = spark.createDataFrame([("1", 1, 2 * 10**9)], INTERVALS_SCHEMA)
    points_df = spark.range(1, 20_001).selectExpr(
        "string(id % 4) AS chromosome", "id * 999 AS start"
    )
    sides = [long_interval_df, points_df.withColumn("end", F.col("start"))][::order]
    assert intervals.overlap_join(*sides).count() == 5_000
    assert max(row_count for row_count, _ in joined_sides) == 25_000
    assert max(max_per_key for _, max_per_key in joined_sides) < 200


@pytest.mark.parametrize(
    ("bounds", "bits"),
    [
        ([], 10),
        ([(5, 5)], 10),
        ([(1, 256)], 12),
        ([(1, 256)] * 200 + [(1, 10**13)], 12),
        ([(-(2**63), 2**63 - 1)], 16),
    ],
    ids=["none", "point", "typical", "one outlier", "everything"],
)
def test_bin_size_scales_with_typical_length_and_is_clamped(spark, bounds, bits):
    df = spark.createDataFrame([("1", *pair) for pair in bounds], INTERVALS_SCHEMA)
    assert_rows(df.agg(intervals.estimate_bin_bits()), [(bits,)])


@pytest.mark.parametrize("length", [700, 9_000])
def test_few_state_regions_are_replicated_across_bins(
    spark, joined_sides, tmp_path, length
):
    starts = range(0, 400 * length, 2 * length)
    regions = [
        {"chrom": "chr1", "chrom_start": n, "chrom_end": n + length} for n in starts
    ]
    segments = [
        {**region, "file_name": "a", "state_name": "Enhancer"} for region in regions
    ]
    write_landing_table(tmp_path, "chromatin_segments", segments)
    write_landing_table(tmp_path, "dnase_clusters", regions[::2])
    expected = [("a", "Enhancer", 200 * length, 100 * length, 0.5)]
    assert_rows(dnase_state_overlap(spark, str(tmp_path)), expected)
    assert max(row_count for row_count, _ in joined_sides) < 1.25 * len(segments)


def test_skewed_signature_is_split_into_blocks(spark, joined_sides):
    rows = [(owner, item) for owner in range(600) for item in (-1, -2, -3, -4, owner)]
    df = spark.createDataFrame(rows, "owner long, item long")
    assert (
        similarity.find_similar_sets(df, "owner", "item", Fraction(1, 2), 5).count()
        == 600 * 599 / 2
    )
    assert max(max_per_key for _, max_per_key in joined_sides) < 200


@pytest.mark.usefixtures("many_partitions", "joined_sides")
def test_overlap_join_distributes_skewed_bin_across_partitions(spark):
    def make_points(num_points, start_expr):
        df = spark.range(num_points).selectExpr(
            "id", "'1' AS chromosome", f"{start_expr} AS start"
        )
        return df.withColumn("end", F.col("start"))

    skewed_df = make_points(30_000, "IF(id % 2 = 0, 0, id * 5000)")
    joined_df = intervals.overlap_join(
        skewed_df, make_points(30_000, "id * 5000").drop("id")
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 4


@pytest.mark.parametrize("seed", range(3))
def test_merge_intervals_merges_across_tile_boundaries(spark, monkeypatch, seed):
    monkeypatch.setattr(intervals, "TILE_BITS", 3)
    rows = random_intervals(seed, 200, 900, [0, 0, 1, 2, 3, 7, 8, 40])
    covered = {
        (chrom, base) for chrom, start, end in rows for base in range(start, end + 1)
    }
    starts = sorted(
        (chrom, base) for chrom, base in covered if (chrom, base - 1) not in covered
    )
    ends = sorted(
        (chrom, base) for chrom, base in covered if (chrom, base + 1) not in covered
    )
    expected = [(chrom, start, end) for (chrom, start), (_, end) in zip(starts, ends)]
    assert_rows(
        intervals.merge_intervals(spark.createDataFrame(rows * 2, INTERVALS_SCHEMA)),
        expected,
    )


@pytest.mark.usefixtures("many_partitions", "nothing_fits_in_memory")
@pytest.mark.parametrize("tile_bits", [1, 4, 20])
def test_region_end_is_set_on_exactly_one_interval_per_region(
    spark, monkeypatch, tile_bits
):
    monkeypatch.setattr(intervals, "TILE_BITS", tile_bits)
    rows = random_intervals(tile_bits, 300, 1500, [0, 0, 1, 2, 3, 7, 8, 70])
    same_start_rows = [(chrom, start, start) for chrom, start, _ in rows]
    df = spark.createDataFrame([*rows, *same_start_rows, *rows], INTERVALS_SCHEMA)
    regions = (
        intervals.label_regions(df)
        .groupBy("chromosome", "region_start")
        .agg(F.max("end").alias("end"), F.collect_list("region_end").alias("marked"))
        .collect()
    )
    assert len(regions) > 20 and all(
        region.marked == [region.end] for region in regions
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_merge_intervals_drops_null_keys_and_handles_max_position(spark):
    max_pos = 2**63 - 1
    rows = [
        ("a", "1", 5, max_pos),
        ("a", "1", 9, 9),
        ("a", "1", max_pos, max_pos),
        ("a", "1", 1, 3),
    ]
    other_rows = [
        ("b", "1", 4, 4),
        (None, "1", 4, 4),
        ("a", None, 4, 4),
        ("a", "1", None, 4),
    ]
    df = spark.createDataFrame(
        [*rows, *other_rows] * 2, f"track string, {INTERVALS_SCHEMA}"
    )
    expected = [("a", "1", 1, 3), ("a", "1", 5, max_pos), ("b", "1", 4, 4)]
    assert_rows(intervals.merge_intervals(df, ["track"]), expected)


def test_site_interval_covers_all_bases_nearest_to_that_site(spark, monkeypatch):
    monkeypatch.setattr(intervals, "TILE_BITS", 4)
    sites = random.Random(4).sample(range(-60, 300), 45)
    df = spark.createDataFrame(
        [("1", site) for site in sites], "chromosome string, site long"
    )
    bounds_by_site = {
        row.site: (row.start, row.end)
        for row in intervals.nearest_site_intervals(df, "site").collect()
    }
    for base in range(min(sites), max(sites) + 1):
        min_distance = min(abs(site - base) for site in sites)
        candidates = {
            site
            for site, (start, end) in bounds_by_site.items()
            if start <= base <= end
        }
        assert {
            site for site in sites if abs(site - base) == min_distance
        } <= candidates
        assert len(candidates) <= 4


@pytest.mark.usefixtures("many_partitions")
def test_ranks_and_medians_of_groups_spanning_partitions(spark):
    rng = random.Random(5)
    groups = {
        group_id: [rng.randrange(150) / 4 for _ in range(size)]
        for group_id, size in enumerate([1, 2, 3, 4, 400, 401])
    }
    rows = [
        (group_id, value) for group_id, values in groups.items() for value in values
    ]
    df = spark.createDataFrame([*rows, (0, None), (9, None)], "g int, v double")
    expected_medians = [
        (group_id, statistics.median(values)) for group_id, values in groups.items()
    ]
    assert_rows(exact_median(df, "g", "v"), expected_medians)

    expected_cume_dist = [
        (g, v, sum(other <= v for _, other in rows) / len(rows)) for g, v in rows
    ]
    ranked_df = with_cume_dist(df, {"v": "share"}).select("g", "v", "share")
    assert_rows(ranked_df, [*expected_cume_dist, (0, None, None), (9, None, None)])


def test_small_lookup_table_is_broadcast(spark):
    assert "BroadcastHashJoin" in executed_plan(
        lookup(spark.range(10), spark.range(5), ["id"])
    )


def test_large_compressible_lookup_table_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1 << 20)
    lookup_df = spark.range(0, 200, 1, 1).selectExpr(
        "id", "array(struct(repeat('x', 10000))) AS text"
    )
    assert "Broadcast" not in executed_plan(
        lookup(spark.range(10**9), lookup_df, ["id"])
    )


@pytest.mark.usefixtures("nothing_fits_in_memory", "many_partitions")
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_distributed_when_lookup_table_is_large(spark, hot_key):
    df = spark.range(8000).selectExpr("id", f"int(IF(id % 2 = 0, {hot_key}, id)) AS k")
    joined_df = lookup(df, spark.range(100).selectExpr("id AS k", "-id AS v"), ["k"])
    assert "Broadcast" not in executed_plan(joined_df)
    assert_rows(
        joined_df, [(k, n, -k if k and k < 100 else None) for n, k in df.collect()]
    )
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 8000 / 4


@pytest.mark.usefixtures("nothing_fits_in_memory", "many_partitions")
def test_precomputed_counts_distribute_hot_key_without_scanning_input(spark):
    df = spark.range(8000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS k")
    counts_df = df.groupBy("k").count()
    joined_df = lookup(df, counts_df, ["k"], "inner", counts="count")
    assert_rows(joined_df, [(k, n, 1 if k else 4000) for n, k in df.collect()])
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows")
    )
    assert partition_sizes_df.agg(F.max("rows")).first()[0] < 8000 / 4

    unreadable_df = spark.range(8000).selectExpr(
        "IF(id < 0, id, raise_error('read')) AS k"
    )
    assert lookup(unreadable_df, counts_df, ["k"], "inner", counts="count").columns == [
        "k",
        "count",
    ]


@pytest.mark.parametrize("label_count", [1, 63, 64])
def test_label_sets_agree_in_both_representations(spark, label_count):
    labels = [f"it's {n:02d}" for n in range(label_count)]
    rows = [
        *((1, label) for label in labels * 2),
        (2, labels[-1]),
        (2, None),
        (3, None),
    ]
    df = spark.createDataFrame(rows, "g int, label string")
    label_set = LabelSet.of(df, "label")
    aggregated_df = df.groupBy("g").agg(label_set.collect().alias("s"))
    result_df = aggregated_df.select("g", label_set.members("s"), label_set.size("s"))
    assert_rows(result_df, [(1, labels, label_count), (2, labels[-1:], 1), (3, [], 0)])


def test_shortest_paths_on_a_long_cycle_with_a_shortcut(spark):
    size = 21
    edges = [*((n, (n + 1) % size) for n in range(size)), (0, 10), (3, 3)]

    def distance(a, b):
        return min((b - a) % size, -a % size + 1 + (b - 10) % size)

    expected = [
        (a, b, distance(a, b)) for a in range(size) for b in range(size) if a != b
    ]
    assert_rows(
        shortest_paths(spark.createDataFrame(edges, ["source", "target"])), expected
    )


@pytest.mark.parametrize("edges_per_task", [150, 10**6])
def test_connected_components_of_path_and_star_graphs(spark, edges_per_task):
    ordered_path = list(range(200))
    star_nodes = list(range(-150, 0))
    shuffled_path = random.Random(6).sample(range(1000, 2**62, 2**50), 300)
    edges = [
        *zip(ordered_path, ordered_path[1:]),
        *zip(shuffled_path, shuffled_path[1:]),
        *((star_nodes[0], node) for node in star_nodes),
        (500, 501),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task
    )
    members_df = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_rows(
        members_df,
        [(ordered_path,), (sorted(shuffled_path),), (star_nodes,), ([500, 501],)],
    )


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(
        spark.createDataFrame([(1, 1)], "a long, b long")
    ).isEmpty()


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(1, 3), Fraction(4, 5)])
def test_similarity_join_finds_all_pairs_meeting_threshold(spark, threshold):
    rng = random.Random(7)
    sets = [{0, *rng.sample(range(26), rng.randint(2, 24))} for _ in range(90)]
    # Worst case: pairs that just meet the Jaccard threshold and whose shared items all sort last.
    item_ids = count(100)
    for small_size in [*range(5, 42), 79, 80, 400]:
        for large_size in {
            small_size,
            rng.randint(small_size, small_size // threshold),
            small_size // threshold,
        }:
            shared = list(
                islice(
                    item_ids,
                    math.ceil((small_size + large_size) * threshold / (1 + threshold)),
                )
            )
            sets += [
                {*shared, *islice(item_ids, size - len(shared))}
                for size in (small_size, large_size)
            ]
    sets += sets[:6] * 2
    rows = [
        (owner, item) for owner, items in enumerate(sets) for item in [*items, None]
    ] * 2
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 5 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    df = spark.createDataFrame(rows, "owner long, item long")
    assert_rows(
        similarity.find_similar_sets(df, "owner", "item", threshold, 5), expected
    )
