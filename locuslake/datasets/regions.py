"""Definitions of datasets with one record per genomic interval."""

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from locuslake.datasets.spec import Dataset, Table, typed_columns
from locuslake.errors import LocusLakeError
from locuslake.functions.genomic import INTERVAL_KEY
from locuslake.operators.keys import key_first, to_one_based
from locuslake.operators.names import rename_columns, sanitize_collapse
from locuslake.sources.formats import TextFormat
from locuslake.sources.tables import with_source_file

# The cell lines for which ENCODE publishes a chromatin state segmentation.
CELL_LINES = (
    "Gm12878",
    "Hepg2",
    "Hsmm",
    "K562",
    "Nhlf",
    "H1hesc",
    "Hmec",
    "Huvec",
    "Nhek",
)

# The leading fields of the BED tables in UCSC's database dumps.
BED_COLUMNS = {
    "bin": "int",
    "chromosome": "string",
    "start": "bigint",
    "end": "bigint",
    "name": "string",
    "score": "int",
}
BED_KEY = dict(zip(INTERVAL_KEY, INTERVAL_KEY))

PANEL_POSITION = ("Position Chromosome", "Position GRCh38 Start", "Position GRCh38 End")
PANEL_COLUMNS = {
    **typed_columns(
        "string",
        "Gene Symbol",
        "Sources(; separated)",
        "Phenotypes",
        "Mode (of inheritance)",
    ),
    "Rating": "int",
    **typed_columns("string", *PANEL_POSITION),
}
PANEL_STEPS = (
    partial(
        rename_columns, mapping={"Sources(; separated)": "Sources_semicolon_separated"}
    ),
    sanitize_collapse,
    partial(with_source_file, name="file_name"),
)


def encode_hmm() -> Dataset:
    """ENCODE chromatin states, one table per cell line. A failed file doesn't stop the others."""
    columns = {
        **BED_COLUMNS,
        "strand": "string",
        **typed_columns("int", "thickStart", "thickEnd"),
        "itemRgb": "string",
    }
    text_format = TextFormat(header=False, null_marker=".")
    steps = [partial(to_one_based, columns=["start", "thickStart"])]
    stems = [f"wgEncodeBroadHmm{cell_line}HMM" for cell_line in CELL_LINES]
    tables = [
        Table(stem, text_format, columns, BED_KEY, steps=steps, files=f"{stem}.bed")
        for stem in stems
    ]
    tolerated_errors = (LocusLakeError, PySparkException, Py4JJavaError)
    return Dataset("encode_hmm", tables, tolerated=tolerated_errors)


def encode_dnase() -> Dataset:
    """ENCODE open chromatin clusters."""
    columns = {
        **BED_COLUMNS,
        "sourceCount": "int",
        **typed_columns("string", "sourceIds", "sourceScores"),
    }
    text_format = TextFormat(header=False)
    return Dataset.of(
        Table("encode_dnase", text_format, columns, BED_KEY, steps=[to_one_based])
    )


def green_db(zero_based: bool = False) -> Dataset:
    """GREEN-DB regulatory regions. Starts are converted to 1-based only if ``zero_based`` is set."""
    key = dict(zip(INTERVAL_KEY, ("#Chromosome", "Start", "End")))
    table = Table(
        "green_db",
        TextFormat(null_marker="NA"),
        {
            **typed_columns("string", *key.values(), "regionID", "std_type"),
            "constraint_pct": "double",
            "controlled_genes": "string",
        },
        key,
        steps=[to_one_based] if zero_based else [],
    )
    return Dataset.of(table, file_by_file=True)


def panelapp() -> Dataset:
    """PanelApp gene panels from archives, with each gene's interval and source file name."""
    table = Table(
        "panelapp",
        TextFormat(trim=True),
        PANEL_COLUMNS,
        key=dict(zip(INTERVAL_KEY, PANEL_POSITION)),
        steps=[key_first, *PANEL_STEPS],
        files="*.tsv",
    )
    return Dataset.of(table, file_by_file=True)


def panelapp_folder() -> Dataset:
    """PanelApp gene panels from an export, read with quoting disabled. No key columns are added."""
    text_format = TextFormat(trim=True, quoting=False)
    return Dataset.of(
        Table("panelapp_folder", text_format, PANEL_COLUMNS, steps=PANEL_STEPS)
    )
