"""Look up bases in a reference genome table and left-align indels against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.functions.evaluation import prevent_filter_pushdown
from locuslake.operators.alleles import common_prefix_length
from locuslake.operators.joins import SideTable
from locuslake.operators.unions import union_by_name
from locuslake.runtime.workspace import materialize

TILE_BITS = 7
TILE_BASES = 1 << TILE_BITS
UNKNOWN_BASE = "N"

# Lookback window for left-alignment: initial size in bases, growth factor per pass, and maximum.
FIRST_REACH = 32
REACH_GROWTH = 16
MAX_REACH = 1 << 17


def build_genome_tiles(segments: DataFrame) -> SideTable:
    """Build fixed-width ``letters`` tiles from (``chromosome``, ``start``, ``bases``) segments.

    A base is known if at least one segment covers it and all covering segments agree on A, C, G or
    T, ignoring case. Each base is one-hot encoded as a hex digit, so a bitwise OR can merge any
    number of overlapping segments, including map-side before the shuffle.
    """
    digits = (
        "translate(regexp_replace(bases, '[^ACGTacgt]', 'F'), 'ACGTacgt', '12481248')"
    )
    aligned = f"concat(repeat('0', int(start & {TILE_BASES - 1})), {digits})"
    chunks = f"regexp_extract_all({aligned}, '.{{1,{TILE_BASES}}}', 0)"
    words = (
        f"rpad(substr(digits, {pos}, 16), 16, '0')" for pos in range(1, TILE_BASES, 16)
    )
    merged = ", ".join(
        f"lpad(hex(bit_or(bigint(conv({w}, 16, -10)))), 16, '0')" for w in words
    )
    letters = f"translate(concat({merged}), '1248035679ABCDEF', 'ACGT{UNKNOWN_BASE * 12}') AS letters"
    return SideTable.of(
        segments.selectExpr(
            "chromosome", "start", f"posexplode({chunks}) AS (step, digits)"
        )
        .groupBy("chromosome", F.expr(f"shiftright(start, {TILE_BITS}) + step AS tile"))
        .agg(F.expr(letters))
    )


def with_reference_bases(
    df: DataFrame, genome: SideTable, start: str, length: str
) -> DataFrame:
    """Add the reference ``bases`` for each row's span, filling unknowns with ``UNKNOWN_BASE``.

    ``start`` and ``length`` are SQL expressions. Rows must be distinct. ``df`` is read twice,
    because only spans that cross a tile boundary need to be regrouped.
    """
    spans = df.selectExpr(
        "*",
        f"shiftright({start}, {TILE_BITS}) AS tile",
        f"int(({start}) & {TILE_BASES - 1}) AS span_offset",
        f"{length} AS span_length",
    )
    extra_tiles = f"shiftright(span_offset + span_length - 1, {TILE_BITS})"
    letters = f"coalesce(letters, '{UNKNOWN_BASE * TILE_BASES}')"
    single_tile_df = genome.join_to(
        spans.filter(f"{extra_tiles} = 0"), ["chromosome", "tile"]
    )
    exploded_df = spans.filter(f"{extra_tiles} > 0").withColumn(
        "tile", F.expr(f"explode(sequence(tile, tile + {extra_tiles}))")
    )
    sorted_tiles = (
        f"sort_array(collect_list(struct(tile, {letters} AS letters))).letters"
    )
    multi_tile_df = (
        genome.join_to(exploded_df, ["chromosome", "tile"])
        .groupBy(*df.columns, "span_offset", "span_length")
        .agg(F.expr(f"array_join({sorted_tiles}, '') AS letters"))
    )
    return union_by_name([single_tile_df, multi_tile_df]).select(
        *df.columns, F.expr(f"substr({letters}, span_offset + 1, span_length) AS bases")
    )


def shift_left(indels: DataFrame, genome: SideTable) -> DataFrame:
    """Left-align distinct indels, with no limit on the shift distance.

    An indel inserts or deletes the bases ``change`` at ``position``. It can shift left by one base,
    rotating ``change``, if the preceding reference base equals its last base. Each pass covers a
    whole lookback window, and only indels that exhaust it continue with a larger one.
    """
    aligned_dfs, lookback = [], FIRST_REACH
    while True:
        repeated = f"repeat(change, int({lookback} DIV length(change)) + 1)"
        shift = common_prefix_length("reverse(bases)", f"reverse({repeated})")
        rotated = (
            "left(right(change, shift % length(change)) || change, length(change))"
        )
        shifted_df = materialize(
            with_reference_bases(
                indels, genome, f"position - {lookback}", str(lookback)
            )
            .select("*", prevent_filter_pushdown(shift=F.expr(shift)))
            .withColumns(
                {"position": F.expr("position - shift"), "change": F.expr(rotated)}
            )
            .select(*indels.columns, F.expr(f"shift = {lookback} AS goes_on"))
        )
        aligned_dfs.append(shifted_df.filter("NOT goes_on").drop("goes_on"))
        indels = shifted_df.filter("goes_on").drop("goes_on")
        if indels.isEmpty():
            return union_by_name(aligned_dfs)
        lookback = min(lookback * REACH_GROWTH, MAX_REACH)
