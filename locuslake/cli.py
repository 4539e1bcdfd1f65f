"""Load genomic annotation releases into Parquet tables, and run jobs on them."""

import argparse
import inspect
import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from locuslake.datasets import CATALOG, find_dataset
from locuslake.datasets.spec import Dataset
from locuslake.errors import LoadFailed, LocusLakeError
from locuslake.jobs import EXAMPLES, JOBS
from locuslake.operators.counts import preview
from locuslake.plans import batches
from locuslake.plans.intake import land_release
from locuslake.plans.loading import LoadOptions, load_files
from locuslake.runtime import filesystem
from locuslake.runtime.session import build_session
from locuslake.sinks.parquet import write_parquet
from locuslake.sources.files import files_to_unpack, list_files, open_files
from locuslake.sources.stored import scan_parquet

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def _assignment(text: str) -> tuple[str, str]:
    name, found, value = text.rpartition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_options(
    function: Callable, assignments: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Keyword arguments from text, each converted to the type of the parameter's default."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(function).parameters.items()
        if isinstance(parameter.default, str | int | float | tuple)
    }

    def convert(name: str, text: str) -> object:
        if name not in defaults:
            raise LocusLakeError(
                f"no option {name!r}; {function.__name__} has {sorted(defaults)}"
            )
        match defaults[name]:
            case bool():
                return text.lower() == "true"
            case tuple():
                return tuple(text.split(","))
            case default:
                return type(default)(text)

    return {name: convert(name, text) for name, text in assignments}


def _show_preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=80)


def _load_files(
    spark: SparkSession, dataset: Dataset, output: str, args: argparse.Namespace
) -> None:
    path = args.input_file or args.input_dir
    if not path:
        raise LocusLakeError("name an input with --input-file or --input-dir")
    options = LoadOptions(
        single_file=args.single_file,
        chromosomes=args.chromosomes,
        replace_all=args.replace_all,
        types=dict(args.type),
        infer_types=not args.no_infer,
        strict=True,
    )
    dataset = dataset.delivered_as(args.separator, args.null_marker, args.table)
    dataset = dataset.by_chromosome() if args.by_chromosome else dataset
    dataset = replace(dataset, file_by_file=dataset.file_by_file or args.file_by_file)
    loaded = load_files(spark, dataset, path, output, options, args.streamed)
    for name, stored in loaded.tables.items():
        print(f"{posixpath.join(output, name)}: {stored.count()} rows")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one provider's release; each of its tables is written below the output folder."""
    dataset = find_dataset(
        args.dataset, **_parse_options(CATALOG[args.dataset], args.option)
    )
    _load_files(spark, dataset, args.output, args)


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert any delimited file or folder to one table, with names and values unchanged."""
    parent, name = posixpath.split(args.output.rstrip("/"))
    _load_files(spark, find_dataset("generic_table", name=name), parent, args)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build several datasets from an input folder; repeat the command to finish after a stop."""
    _show_preview(
        batches.build_catalog(spark, args.datasets, args.input_dir, args.output)
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a list of files into one table, going on past missing and broken ones."""
    tables = find_dataset(args.dataset).tables
    if len(tables) != 1:
        raise LocusLakeError(f"{args.dataset} has several tables; use the load command")
    paths = sorted({filesystem.qualify_path(spark, path) for path in args.files})
    existing = [path for path in paths if filesystem.exists(spark, path)]
    requested = spark.createDataFrame([(path,) for path in paths], "file_path string")
    files = files_to_unpack(list_files(spark, existing), args.streamed)
    report = batches.ingest_files(requested, files, tables[0], args.output)
    problems = report.filter("status <> 'ok'")
    if count := problems.count():
        _show_preview(problems)
        raise LoadFailed(f"{count} of {len(paths)} files were not converted")


def _import_hgmd(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import the three tables of one HGMD version beside any other versions."""
    archives = open_files(
        spark, args.archives, file_by_file=True, streamed=args.streamed
    )
    batches.import_hgmd_version(
        archives, args.version, args.output, args.ending, args.again
    )
    print(
        "imported versions:",
        *sorted(batches.imported_hgmd_versions(spark, args.output)),
    )


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a provider's files to the landing tables, from which the analyses read."""
    dataset = find_dataset(args.dataset)
    delivery = open_files(
        spark, args.path, dataset.file_by_file, dataset.members, args.streamed
    )
    land_release(dataset, delivery, args.output, args.release_date)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on an input folder and store its result below the output folder."""
    job = (JOBS | EXAMPLES)[args.job]
    options = _parse_options(job, args.option)
    parameters = inspect.signature(job).parameters.keys()
    if parameters & {"strict", "options"}:
        options = {"strict": True, **options}
    if parameters & {"output", "options"}:
        _show_preview(job(spark, args.input_dir, output=args.output, **options))
    else:
        result = job(spark, args.input_dir, **options)
        _show_preview(write_parquet(result, posixpath.join(args.output, args.job)))


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a stored table's schema and first rows."""
    stored = scan_parquet(spark, args.table, args.chromosomes)
    stored.printSchema()
    preview(stored, args.rows, args.order_by).show(args.rows)


def _print_catalog() -> None:
    for title, functions in (
        ("Datasets", CATALOG),
        ("Jobs", JOBS),
        ("Examples", EXAMPLES),
    ):
        print(f"{title}:")
        for name, function in functions.items():
            print(f"  {name:<30} {inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="locuslake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the datasets and jobs.")

    def command(name: str, action: Callable, *parents: argparse.ArgumentParser):
        text = inspect.getdoc(action)
        subparser = commands.add_parser(
            name, help=text, description=text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    repeatable = {"type": _assignment, "action": "append", "default": []}
    shared = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    output, folder, options, files, access = shared
    access.add_argument(
        "--streamed",
        action="store_true",
        help="read packed files with pyarrow, at any size",
    )
    output.add_argument("-O", "--output", required=True, help="where to write")
    folder.add_argument("-D", "--input-dir", required=True, help="the input folder")
    options.add_argument(
        "--option", metavar="NAME=VALUE", help="a parameter", **repeatable
    )

    add = files.add_argument
    add("-I", "--input-file", help="a file, archive or glob; wins over --input-dir")
    add("-D", "--input-dir", help="a folder of files")
    add("-S", "--separator", help="comma, tab, semicolon, pipe or the text itself")
    add("--null-marker", help="text that means a missing value")
    add("--table", help="the files hold only this table of the dataset")
    add(
        "--single-file",
        action=argparse.BooleanOptionalAction,
        help="write each table as one file",
    )
    add("--by-chromosome", action="store_true", help="write one folder per chromosome")
    add("--chromosomes", nargs="+", help="load and replace only these")
    add(
        "--replace-all",
        action="store_true",
        help="drop stored chromosomes that the input lacks",
    )
    add("--type", metavar="HEADER=TYPE", help="declare a column's type", **repeatable)
    add("--no-infer", action="store_true", help="keep undeclared columns as text")
    add(
        "--file-by-file",
        action="store_true",
        help="match headers by name; set broken files aside",
    )

    add = command("load", _load, files, access, options, output)
    add("dataset", choices=CATALOG, metavar="DATASET")

    command("convert", _convert, files, access, output)

    command("build", _build, folder, output)("datasets", nargs="+", metavar="DATASET")

    add = command("ingest", _ingest, access, output)
    add("dataset", choices=CATALOG, metavar="DATASET")
    add("files", nargs="+", metavar="FILE")

    add = command("import-hgmd", _import_hgmd, access, output)
    add("archives", help="an archive, or a folder of archives or unpacked files")
    add("--version", required=True, help="for example HGMD2024Q1")
    add(
        "--ending",
        default=".txt",
        help="what follows the table's name in a member's name",
    )
    add(
        "--again",
        action="store_true",
        help="import the version even if it is already there",
    )

    add = command("land", _land, access, output)
    add("dataset", choices=CATALOG, metavar="DATASET")
    add("path", help="a file, archive, folder or glob")
    add("--release-date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD")

    command("run", _run, folder, options, output)(
        "job", choices=JOBS | EXAMPLES, metavar="JOB"
    )

    add = command("preview", _preview)
    add("table", help="the table's folder")
    add("--chromosomes", help="one chromosome, or a pattern such as '2?'")
    add("--rows", type=int, default=5)
    add("--order-by", nargs="+", default=[], metavar="COLUMN")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if any input was missing, broken or didn't fit."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("locuslake").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except LocusLakeError as error:
        logger.error("%s", error)
        return 1
    return 0
