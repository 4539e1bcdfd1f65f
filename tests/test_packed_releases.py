"""Compare loads of gzip and tar releases with a standard-library reference parser."""

import gzip
import hashlib
import io
import re
import tarfile
from collections.abc import Iterator
from fnmatch import fnmatchcase

import numpy as np
import pyarrow.parquet as pq
import pytest

from locuslake.cookbook import expressions, reading, shaping
from locuslake.plans import batches, evidence, releases
from tests.helpers import assert_rows

CLASS_TAGS = ("DM", "DM?", "DP", "DFP", "FP", "R")


class UnpackedFiles:
    """Extracted members of each gzip or tar input file; corrupt files map to ``None``."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.members = {
            row["file_path"]: self._members(row["file_path"], row["file_bytes"])
            for row in pq.read_table(f"{folder}/release_files.parquet").to_pylist()
            if row["file_path"].endswith(("gz", ".tar"))
        }

    @staticmethod
    def _members(path: str, content: bytes) -> list[tuple[str, bytes]] | None:
        try:
            content = gzip.decompress(content) if path.endswith("gz") else content
            if ".tar" not in path:
                return [(path, content)]
            with tarfile.open(fileobj=io.BytesIO(content)) as archive:
                return [
                    (m.name.removeprefix("./"), archive.extractfile(m).read())
                    for m in archive
                ]
        except (OSError, EOFError, tarfile.TarError):
            return None

    def texts(self, release: str, pattern: str) -> Iterator[tuple[str, list[str]]]:
        for path, members in self.members.items():
            for name, content in members or []:
                if path.startswith(f"{release}/") and fnmatchcase(name, pattern):
                    yield name, [
                        line for line in content.decode().splitlines() if line.strip()
                    ]

    def records(
        self, release: str, pattern: str, null_marker: str = ""
    ) -> Iterator[list]:
        """Yield each record's fields, padded or truncated to the header, plus the member name."""
        for name, (header, *lines) in self.texts(release, pattern):
            for line in lines:
                fields = pad_to_length(line.split("\t"), header.count("\t") + 1)
                yield [
                    *(
                        None if field in ("", null_marker) else field
                        for field in fields
                    ),
                    name,
                ]


def pad_to_length(values: list, length: int) -> list:
    return (values + [None] * length)[:length]


def parse_integer(text):
    match = re.fullmatch(r" *([+-]?\d+)(\.\d*)? *", text or "")
    return int(match[1]) if match else None


def parse_float(text, float_type=float):
    try:
        number = float(float_type(text or ""))
    except ValueError:
        return None
    return number if np.isfinite(number) else None


def interval(chromosome, start, end):
    return (
        (chromosome or "").removeprefix("chr") or None,
        parse_integer(start),
        parse_integer(end),
    )


def split_id_and_symbol(text):
    return pad_to_length(text.split("_") if text else [], 2)


def parse_gene_row(fields):
    return *interval(*fields[1:4]), *split_id_and_symbol(fields[0])


def parse_class_lists(text):
    def parse_phenotypes(tag, segment):
        actual_tag, _, body = segment.partition("[")
        return (body.partition("]")[0] if actual_tag == tag else "").split(",")

    return pad_to_length(
        list(map(parse_phenotypes, CLASS_TAGS, text.split("~") if text else [])), 6
    )


@pytest.fixture(scope="module")
def unpacked(any_folder):
    return UnpackedFiles(any_folder)


def test_green_db(spark, unpacked):
    records = unpacked.records("green_db", "*", "NA")
    expected = [
        (*interval(*f[:3]), f[3], f[4], parse_float(f[5]), f[6]) for f in records
    ]
    assert_rows(releases.green_db(spark, unpacked.folder), expected)


def test_hgmd_variant(spark, unpacked):
    expected = [
        (
            *interval(*f[:3]),
            *f[3:9],
            parse_float(f[9], np.float32),
            parse_integer(f[10]),
            parse_integer(f[11]),
        )
        for f in unpacked.records("hgmd", "hg38_HGMD2024Q1_variant.txt", ".")
    ]
    assert_rows(releases.hgmd_variant(spark, unpacked.folder), expected)


def test_hgmd_gene_lite(spark, unpacked):
    records = unpacked.records("hgmd", "hg38_HGMD2024Q1_gene_lite.txt", ".")
    expected = [(*parse_gene_row(f), f[4] and f[4].split(",")) for f in records]
    assert_rows(releases.hgmd_gene_lite(spark, unpacked.folder), expected)


def test_hgmd_gene_sorted(spark, unpacked):
    records = unpacked.records("hgmd", "hg38_HGMD2024Q1_gene_sorted.txt", ".")
    expected = [(*parse_gene_row(f), *parse_class_lists(f[4])) for f in records]
    assert_rows(releases.hgmd_gene_sorted(spark, unpacked.folder), expected)


def test_hgmd_release(spark, unpacked):
    expected = []
    for version in ("HGMD2023Q3", "HGMD2024Q1"):
        for kind, chrom_index in (("gene_lite", 1), ("gene_sorted", 1), ("variant", 0)):
            table_name = f"hg38_{version}_{kind}"
            records = unpacked.records("hgmd", f"{table_name}.txt", ".")
            has_position = [
                None not in interval(*f[chrom_index : chrom_index + 3])[:2]
                for f in records
            ]
            expected.append((table_name, version, len(has_position), sum(has_position)))
    assert_rows(batches.hgmd_release(spark, unpacked.folder), expected)


def test_hgmd_version_diff(spark, unpacked):
    def read_mutations(version):
        classes, loci = {}, {}
        for f in unpacked.records("hgmd", f"hg38_{version}_variant.txt", "."):
            classes[f[5]] = sorted({*classes.get(f[5], ()), f[6]} - {None})
            loci.setdefault(f[5], []).append((*interval(*f[:3])[:2], f[3], f[4], f[7]))
        return classes, loci

    (old_classes, old_loci), (new_classes, new_loci) = read_mutations(
        "HGMD2023Q3"
    ), read_mutations("HGMD2024Q1")
    expected = []
    for hgmd_id, loci in (old_loci | new_loci).items():
        if hgmd_id and old_classes.get(hgmd_id) != new_classes.get(hgmd_id):
            change = (None, "withdrawn", "added", "reclassified")[
                (hgmd_id in old_classes) + 2 * (hgmd_id in new_classes)
            ]
            first_locus = min(
                loci, key=lambda locus: [(field is None, field) for field in locus]
            )
            expected.append(
                (
                    hgmd_id,
                    change,
                    old_classes.get(hgmd_id),
                    new_classes.get(hgmd_id),
                    *first_locus,
                )
            )
    assert_rows(evidence.hgmd_version_diff(spark, unpacked.folder), expected)


def test_panelapp(spark, unpacked):
    records = unpacked.records("panelapp", "*.tsv")
    trimmed = (
        [(field or "").strip(" ") or None for field in fields] for fields in records
    )
    expected = [
        (*interval(*f[5:8]), *f[:4], parse_integer(f[4]), f[8]) for f in trimmed
    ]
    assert_rows(releases.panelapp(spark, unpacked.folder), expected)


def test_hpo_annotations(spark, unpacked):
    expected = []
    for _, lines in unpacked.texts("hpo", "phenotype.hpoa"):
        header, *data_lines = (line for line in lines if not line.startswith("#"))
        expected += [
            pad_to_length(line.split("\t"), 7) for line in data_lines if line != header
        ]
    assert_rows(releases.hpo_annotations(spark, unpacked.folder), expected)


def test_hpo_tables(spark, unpacked):
    result_df = releases.hpo_tables(spark, unpacked.folder)
    expected = []
    for table, member, null_marker in [
        ("HPO_genes_to_disease", "genes_to_disease.txt", ""),
        ("HPO_genes_to_phenotype", "genes_to_phenotype.txt", "-"),
        ("HPO_phenotype_to_genes", "phenotype_to_genes.txt", ""),
        ("HPO_ontology", "hp.tsv", ""),
    ]:
        _, (header, *_) = next(unpacked.texts("hpo", member))
        for fields in unpacked.records("hpo", member, null_marker):
            row = dict(zip(header.split("\t"), fields), table_name=table)
            row["ncbi_gene_id"] = parse_integer(row.get("ncbi_gene_id"))
            expected.append(map(row.get, result_df.columns))
    assert_rows(result_df, expected)


def test_cookbook_examples(spark, unpacked):
    def read_fields(release, pattern, null_marker=""):
        return [
            record[:-1] for record in unpacked.records(release, pattern, null_marker)
        ]

    folder = unpacked.folder
    assert_rows(reading.compressed_regions(spark, folder), read_fields("green_db", "*"))

    mutations = read_fields("hgmd", "hg38_HGMD2023Q3_variant.txt")
    assert_rows(reading.archived_mutations(spark, folder), mutations)
    renamed_df = shaping.mutations_without_version_tag(spark, folder)
    assert renamed_df.columns[5:8] == ["id", "variant_class", "symbol"]
    assert_rows(renamed_df, mutations)

    genes = read_fields("hgmd", "hg38_HGMD2024Q1_gene_sorted.txt", ".")
    expected_keys = [(f[0], *split_id_and_symbol(f[0])) for f in genes]
    assert_rows(expressions.gene_ids_and_symbols(spark, folder), expected_keys)
    expected_classes = [(f[4], *parse_class_lists(f[4])) for f in genes]
    assert_rows(
        expressions.phenotypes_by_mutation_class(spark, folder), expected_classes
    )
