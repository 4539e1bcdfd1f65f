"""Joining and merging closed intervals, given as ``chromosome``, ``start`` and ``end``.

No step is partitioned by chromosome alone, and the rows that a long interval or a crowded place
brings together are cut into blocks of bounded size.

All functions expect ``start <= end`` and no nulls in these three columns or in those that they
group by.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuslake.functions.sqltext import quoted
from locuslake.operators.joins import SideTable, blocked_join, lookup

# By default, the finest bins are 2**10 bases wide.
BIN_BITS = 10
# Each level of bins is 2**6 times coarser than the one below.
LEVEL_BITS = 6
# In bins of 16 times their length, only one interval in 16 is copied to a second bin.
LENGTHS_PER_BIN = 16
# Ordered work is done within tiles of 2**20 bases; one row per tile carries it across them.
TILE_BITS = 20

_BIN_KEYS = ["chromosome", "level", "bin_no"]


def _with_bin_level(
    df: DataFrame, start: str, end: str, bin_bits: int, name: str
) -> DataFrame:
    """Add the finest level, as a bit shift, at which an interval touches at most 64 bins."""
    *finer, coarsest = range(bin_bits, 64, LEVEL_BITS)
    fits = (
        f"WHEN shiftright({end}, {bits}) - shiftright({start}, {bits}) < {1 << LEVEL_BITS}"
        f" THEN {bits}"
        for bits in finer
    )
    return df.selectExpr("*", f"CASE {' '.join(fits)} ELSE {coarsest} END AS {name}")


def _explode_to_bins(
    df: DataFrame, start: str, end: str, own: str, others: Sequence[int]
) -> DataFrame:
    """One row per bin touched, at the row's own level and the other side's coarser ones."""
    candidates = ", ".join(
        [own, *(f"IF({own} < {level}, {level}, NULL)" for level in others)]
    )
    bins = f"sequence(shiftright({start}, level), shiftright({end}, level))"
    return (
        df.selectExpr("*", f"explode(array({candidates})) AS level")
        .filter("level IS NOT NULL")
        .selectExpr("*", f"explode({bins}) AS bin_no")
    )


def _coarse_bins(
    rows: DataFrame, start: str, end: str, own: str, finest: int
) -> DataFrame:
    """The bins that intervals above the ``finest`` level occupy at their own."""
    return _explode_to_bins(
        rows.filter(f"{own} > {finest}"), start, end, own, ()
    ).select(_BIN_KEYS)


def estimate_bin_bits() -> Column:
    """An aggregate of intervals: ``bin_bits`` at which :func:`overlap_join` copies few of them.

    It goes by the geometric mean of their lengths, which a few huge ones hardly move. Wider bins
    trade copies for comparisons, so it suits merged regions, which can't pile up in a bin, and
    stays between the default and one level above it.
    """
    typical_length = "exp(avg(ln(double(`end`) - start + 1)))"
    bits = f"int(round(log2({LENGTHS_PER_BIN} * {typical_length})))"
    return F.expr(
        f"least(greatest({bits}, {BIN_BITS}), {BIN_BITS + LEVEL_BITS}) AS bin_bits"
    )


def overlap_join(
    left: DataFrame, right: DataFrame, bin_bits: int = BIN_BITS, keep_left: bool = False
) -> DataFrame:
    """Each pair of intervals that share a base, once.

    The right side's bounds are returned as ``right_start`` and ``right_end``; its other columns
    must not clash with the left's. This is an equi-join on bins. A pair meets at the level of its
    longer interval, in the bin of the first shared base, so an interval of any length is copied to
    a bounded number of bins, and to a coarser bin only if a long interval lies in it. Both sides
    are read more than once, so pass stored tables.

    Args:
        left: Intervals with any further columns.
        right: Intervals with any further columns.
        bin_bits: The finest bins are ``2**bin_bits`` bases wide; about the typical length is best,
            or :func:`fitting_bin_bits` if both sides are merged.
        keep_left: Also give each left interval one row in which the right's columns are null, so
            that an aggregate over the pairs covers intervals without any.
    """
    if not 1 <= bin_bits <= 32:
        raise ValueError("bin_bits must be between 1 and 32")
    right = right.withColumnsRenamed({"start": "right_start", "end": "right_end"})
    left_rows = _with_bin_level(left, "start", "`end`", bin_bits, "left_level")
    right_rows = _with_bin_level(
        right, "right_start", "right_end", bin_bits, "right_level"
    )

    # At most eleven levels per side.
    levels = (
        left_rows.selectExpr("true AS is_left", "left_level AS level")
        .union(right_rows.selectExpr("false", "right_level"))
        .distinct()
        .collect()
    )
    left_levels = [level for is_left, level in levels if is_left]
    right_levels = [level for is_left, level in levels if not is_left]

    left_bins = _explode_to_bins(
        left_rows, "start", "`end`", "left_level", right_levels
    )
    right_bins = _explode_to_bins(
        right_rows, "right_start", "right_end", "right_level", left_levels
    )
    if len(used := {*left_levels, *right_levels}) > 1:
        occupied = _coarse_bins(
            left_rows, "start", "`end`", "left_level", min(used)
        ).union(
            _coarse_bins(
                right_rows, "right_start", "right_end", "right_level", min(used)
            )
        )
        marks = SideTable.of(occupied.distinct().withColumn("occupied", F.lit(True)))
        left_bins, right_bins = (
            marks.join_to(bins, _BIN_KEYS)
            .filter(f"level = {own} OR occupied")
            .drop("occupied")
            for bins, own in ((left_bins, "left_level"), (right_bins, "right_level"))
        )
    pairs = (
        blocked_join(left_bins, right_bins, _BIN_KEYS)
        .filter("""start <= right_end AND right_start <= `end`
            AND level = greatest(left_level, right_level)
            AND bin_no = shiftright(greatest(start, right_start), level)""")
        .drop("level", "bin_no", "left_level", "right_level")
    )
    return pairs.unionByName(left, allowMissingColumns=True) if keep_left else pairs


def label_regions(intervals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``region_start``: the first base of the unbroken run of bases that an interval is in.

    Intervals of one chromosome and ``by`` group that overlap or adjoin are in one run. Runs are
    found within each tile first. Only a tile's last run can reach into later tiles, so one row per
    tile is enough to join up chains of any length.

    Exactly one interval of each run, its last, also gets the run's last base as ``region_end``.
    """
    group = [*by, "chromosome"]
    in_tile = Window.partitionBy(*group, "tile").orderBy("start")
    tiles = Window.partitionBy(*group).orderBy("tile")
    earlier_tiles = tiles.rowsBetween(Window.unboundedPreceding, -1)

    def opens_run(start: str, reach: str) -> str:
        return f"({reach} IS NULL OR {start} > try_add({reach}, 1)) IS TRUE"

    def opening(start: str, reach: str) -> Column:
        return F.expr(f"IF({opens_run(start, reach)}, {start}, NULL)")

    local = (
        intervals.withColumn("tile", F.shiftright("start", TILE_BITS))
        # The join would infer this for one of its sides only, and they could then share no shuffle.
        .filter(
            " AND ".join(f"{quoted(name)} IS NOT NULL" for name in [*group, "tile"])
        )
        .withColumn(
            "reach",
            F.max("end").over(in_tile.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("next_start", F.lead("start").over(in_tile))
        .withColumn("opening", opening("start", "reach"))
        .withColumn("local_start", F.max("opening").over(in_tile))
        .drop("opening")
    )
    incoming = (
        local.groupBy(*group, "tile")
        .agg(
            F.min("start").alias("first_start"),
            F.max("local_start").alias("last_start"),
            F.max("end").alias("tile_end"),
        )
        .withColumn("incoming_end", F.max("tile_end").over(earlier_tiles))
        .withColumn("next_tile_start", F.lead("first_start").over(tiles))
        .withColumn("opening", opening("last_start", "incoming_end"))
        .withColumn("incoming_start", F.max("opening").over(earlier_tiles))
        .select(*group, "tile", "incoming_start", "incoming_end", "next_tile_start")
    )
    region_start = (
        f"IF({opens_run('local_start', 'incoming_end')}, local_start, incoming_start)"
    )
    following = "coalesce(next_start, next_tile_start)"
    reach = "greatest(`end`, reach, incoming_end)"
    region_end = (
        f"IF({following} IS NULL OR {opens_run(following, reach)}, {reach}, NULL)"
    )
    return local.join(incoming, [*group, "tile"]).select(
        *intervals.columns,
        F.expr(region_start).alias("region_start"),
        F.expr(region_end).alias("region_end"),
    )


def merge_intervals(intervals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group, the longest unbroken runs of covered bases."""
    # One interval per start bounds what a tile can hold, however many are piled up in it.
    longest = intervals.groupBy(*by, "chromosome", "start").agg(
        F.max("end").alias("end")
    )
    return (
        label_regions(longest, by)
        .filter("region_end IS NOT NULL")
        .select(*by, "chromosome", "region_start", "region_end")
        .withColumnsRenamed({"region_start": "start", "region_end": "end"})
    )


def nearest_site_intervals(sites: DataFrame, position: str) -> DataFrame:
    """Give each site an interval that holds every base to which it is a nearest site.

    It runs from halfway to the previous site to halfway to the next, and stops at a chromosome's
    outermost sites; see :func:`clamped_to_sites`. That turns a nearest-neighbour search without
    distance limit into an overlap join. A chromosome must not have two sites at one position.
    """
    in_tile = Window.partitionBy(
        "chromosome", F.shiftright(position, TILE_BITS)
    ).orderBy(position)
    neighbours = sites.withColumns(
        {
            "previous": F.lag(position).over(in_tile),
            "next": F.lead(position).over(in_tile),
        }
    )
    # Only the first and last site of each tile need to look beyond it.
    at_edge = "previous IS NULL OR next IS NULL"
    edges = Window.partitionBy("chromosome").orderBy(position)
    across_tiles = neighbours.filter(at_edge).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(position).over(edges)),
            "next": F.coalesce("next", F.lead(position).over(edges)),
        }
    )
    half = f"shiftright({position}, 1)"
    return (
        neighbours.filter(f"NOT ({at_edge})")
        .unionByName(across_tiles)
        .selectExpr(
            "* EXCEPT (previous, next)",
            f"coalesce({half} + shiftright(previous, 1), {position}) AS start",
            f"coalesce({half} + shiftright(next, 1) + 1, {position}) AS `end`",
        )
    )


def clamp_to_site_range(
    intervals: DataFrame, sites: DataFrame, position: str
) -> DataFrame:
    """Move bounds that lie beyond a chromosome's outermost site onto it, which is their nearest."""
    extents = sites.groupBy("chromosome").agg(
        F.min(position).alias("first_site"), F.max(position).alias("last_site")
    )
    clamped = {
        end: F.least(F.greatest(end, "first_site"), "last_site")
        for end in ("start", "end")
    }
    return (
        lookup(intervals, extents, ["chromosome"])
        .withColumns(clamped)
        .select(intervals.columns)
    )
