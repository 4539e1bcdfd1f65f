"""Small synthetic landing tables of edge-case rows for the tests.

Values are drawn from small pools, so join keys match across tables, and the data is skewed: a third
of each table's rows share one key. Every nullable field is null in at least one row.
"""

import csv
import gzip
import io
import random
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from locuslake.datasets import find_dataset
from locuslake.datasets.spec import Table
from locuslake.sources.landing import SCHEMAS, landing_types
from tests.helpers import block_gzip, make_tar

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

CHROMOSOMES = ["1", "chr1", "21", "chrX"] * 4
CHROMOSOMES += ["22", "Chr7", "M", "chr", "chrchr2", "2a", "01", "."]
POSITIONS = ["100", "65536", "70000"] * 4
POSITIONS += ["101", "100.7", " 100 ", "+65535", "0", "-3", "12?", "."]
ALLELES = ["A", "C", "G"] * 5
ALLELES += ["T", "a", "N", "-", "-", "CG", "ACG", "AGG", "AG", "ACGT" * 900, "."]
REALS = ["0.5", "0.25", "1e-5", "3E-2", " 0.75", "-0.0", "0", "21.", ".5"]
REALS += ["n/a", "NaN", "1e999", "."]
GENES = ["HOT"] * 6
GENES += ["AB1", "ab1", " AB1", "CD2", "OLD3", "MALAT1", "ÉF4", "éf4", "NONE", "-", "."]
SIGNIFICANCES = [
    *["Pathogenic", "Benign"] * 2,
    "Likely_benign|x",
    "|Benign",
    "a||a",
    "pathogenic",
]
STATES = ["4_Enhancer", "5_Enhancer", "weak_enhancer", "1_Promoter", "."]
TEXTS = ["plain", " padded ", "a, b", 'say "hi"', "back\\slash", "é;β|", "#x"]
TEXTS += ["NA", "N.A.", ".", "-"]
COHORTS = ["gnomad", "gnomad", "allofus", "regeneron", "o'ther"]
RELEASES = [date(2024, 1, 8), date(2024, 4, 8), date(2024, 7, 8), date(2024, 10, 8)]

LINE_DATASETS = (
    *(
        "intervar",
        "annovar_genome",
        "cadd_splice",
        "mutformer",
        "cosmic_noncoding",
        "autopvs1",
    ),
    *(
        "remm",
        "primateai_3d",
        "promoterai",
        "alphamissense_scores",
        "dbnsfp_gene",
        "hgnc",
        "midb",
    ),
    *("cosmic_gene_census", "morbid_genes", "rvis", "olida", "panelapp_folder"),
)


def write_landing_table(
    table_root: Path, name: str, rows: Sequence[dict], part: str = "0"
) -> None:
    """Write a Parquet part file to a landing table. Fields missing from a row are null."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype]) for column, dtype in landing_types(name).items()
    )
    table_dir = table_root / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{part}.parquet"
    )


class EdgeCaseRowGenerator:
    """Generates edge-case rows, with one method named after each landing table."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, values: Sequence) -> object:
        """Return a random element, or occasionally a missing value (null or empty string)."""
        if self.random.random() < 0.06:
            return (
                self.random.choice([None, ""]) if isinstance(values[0], str) else None
            )
        return self.random.choice(values)

    def listed(self, values: Sequence[str], count: int, separator: str) -> str | None:
        return self.pick([separator.join(self.random.choices(values, k=count))])

    def key(self, position_col: str = "pos") -> dict:
        key_cols = ("chrom", position_col, "ref_allele", "alt_allele")
        if self.random.random() < 1 / 3:
            return dict(zip(key_cols, ("chr1", "100", "A", "G")))
        return dict(
            zip(key_cols, map(self.pick, (CHROMOSOMES, POSITIONS, ALLELES, ALLELES)))
        )

    def interval(self) -> dict:
        start = self.pick(
            [0, 99, 100, 4096, 65534, 65535, 65536, 69999, 2**20 - 1, 2**20, 2**40]
        )
        length = self.random.choice([-5, 0, 1, 1, 2, 200, 200, 4464, 65536, 3_000_000])
        end = self.pick([(start or 0) + length])
        return {"chrom": self.pick(CHROMOSOMES), "chrom_start": start, "chrom_end": end}

    def dbnsfp_variants(self) -> list[dict]:
        def make_row() -> dict:
            num_transcripts = self.random.randint(1, 4)
            row = {
                "genename": self.pick(GENES),
                "hg19_pos": self.pick(POSITIONS),
                **self.key(),
            }
            for name in landing_types("dbnsfp_variants"):
                count = self.random.choice([num_transcripts] * 4 + [1, 2, 5])
                if name == "vep_canonical":
                    row[name] = self.listed(
                        ["YES", "YES", ".", "YESX", ""], num_transcripts, ";"
                    )
                elif name == "aloft_pred":
                    labels = [
                        "Tolerant",
                        "Dominant",
                        "Tolerant|Recessive",
                        "Tolerant/Dominant",
                        ".",
                    ]
                    row[name] = self.listed(labels, count, ";")
                elif name.endswith("_pred"):
                    row[name] = self.listed(
                        [*"DPHMUTBNLA.d", "", " D", "LP"], count, ";"
                    )
                elif name in ("ensembl_transcriptid", "sift_score", "provean_score"):
                    row[name] = self.listed([*REALS, ""], count, ";")
                elif name not in row:
                    row[name] = self.pick(TEXTS if name.startswith("aa") else REALS)
            return row

        return [make_row() for _ in range(600)]

    def clinvar_records(self) -> list[dict]:
        return [
            {
                **self.key(),
                "record_id": record_id,
                "variation_id": self.random.choice(
                    [7, *self.random.choices(range(70), k=2)]
                ),
                "release_date": self.random.choice(RELEASES),
                "received_at": datetime(2024, 11, 1)
                + timedelta(self.random.choice([0, 45, 70])),
                "clnsig": self.pick(SIGNIFICANCES),
                "clndn": self.pick(TEXTS),
                "geneinfo": self.pick(GENES),
            }
            for record_id in self.random.sample(range(10_000), 500)
        ]

    def allele_frequencies(self) -> list[dict]:
        return [
            {
                **self.key("start_pos"),
                "cohort": self.random.choice(COHORTS),
                "end_pos": self.pick([*POSITIONS, "9000000000000"]),
                "ac": self.pick(["0", "1", "2", "5.9", "-1", "x"]),
                "an": self.pick(["0", "4", "10", "20", "."]),
                **{
                    name: self.pick(REALS)
                    for name in ("af", "af_afr", "af_eas", "af_nfe")
                },
            }
            for _ in range(900)
        ]

    def missense_scores(self) -> list[dict]:
        rows = [
            {
                **self.key(),
                "file_set": self.random.choice(["hg38", "hg38", "isoforms"]),
                "uniprot_id": self.pick(["P1", "P1", "P2-2", "P3 (é)", "P9"]),
                "protein_variant": self.pick(
                    ["M1A", "M1A", "M1C", "K2U", "K2A", "m1A"]
                ),
                "am_pathogenicity": self.pick(REALS),
                "am_class": self.pick(TEXTS),
            }
            for _ in range(200)
        ]
        return [
            *rows,
            {"file_set": "hg38", "chrom": "#CHROM", "pos": "5"},
            {"file_set": "hg38"},
        ]

    def chromatin_segments(self) -> list[dict]:
        return [
            {
                **self.interval(),
                "file_name": f"wgEncodeBroadHmm{self.random.choice(['K562', 'Nhek', 'X'])}HMM.bed",
                "state_name": self.pick(STATES),
                "strand": self.pick(["+", "."]),
                "thick_start": self.pick([0, 2**31 - 1]),
            }
            for _ in range(300)
        ]

    def dnase_clusters(self) -> list[dict]:
        return [
            {},
            *(
                {**self.interval(), "source_ids": self.pick(["1,2,"])}
                for _ in range(60)
            ),
        ]

    def gene_records(self) -> list[dict]:
        def make_synonyms(gene_id: int) -> str | None:
            if gene_id >= 30:
                return f"link{gene_id}| LINK{gene_id + 1}"
            return self.listed([*GENES, "", "FREE"], 2, "|")

        return [
            {
                "gene_id": gene_id,
                "taxon": 10090 if gene_id % 17 == 3 else 9606,
                "symbol": self.pick(
                    GENES[:10] if gene_id < 12 else [f"G{gene_id}", "-"]
                ),
                "synonyms": make_synonyms(gene_id),
                "chrom": self.pick(["1", "chr1", "X", "X|Y", "-"]),
                "description": self.pick(TEXTS),
            }
            for gene_id in range(80)
        ]

    def refseq_mappings(self) -> list[dict]:
        positions = [
            *POSITIONS,
            "-",
            "98",
            "4000",
            "4194",
            "300000",
            "500002",
            "5000000000",
        ]
        return [
            {
                "gene_id": self.random.choice(
                    [5, *self.random.choices(range(90), k=2)]
                ),
                "taxon": self.random.choice([9606, 9606, 9606, 10090]),
                "rna_accession": self.pick(["R1.1", "R2.1", "-", "NA"]),
                "start_pos": self.pick(positions),
                "end_pos": self.pick(positions),
                "orientation": self.pick(["+", "-", "?"]),
                "assembly": self.pick(
                    [*["Primary Assembly"] * 3, "Alternate Assembly"]
                ),
            }
            for _ in range(150)
        ]

    def phenotype_terms(self) -> list[dict]:
        def make_parents(term: int) -> str | None:
            if term < 20:
                return f"T{term + 1}"
            return self.listed([*(f"T{n}" for n in range(15, 45)), "", " T1"], 2, "|")

        return [
            {"term_id": f"T{n}", "term_name": "x", "parent_ids": make_parents(n)}
            for n in range(40)
        ]

    def gene_phenotypes(self) -> list[dict]:
        return [
            {
                "gene_id": self.random.randrange(50),
                "gene_symbol": self.pick(GENES[3:]),
                "term_id": self.pick([*(f"T{n}" for n in range(8, 50, 5)), "-"]),
                "disease_id": self.pick(["D1", "D2", "D3", "-"]),
            }
            for _ in range(500)
        ]

    def reference_sequence(self) -> list[dict]:
        def make_chunk(chrom: str, start: int, bases: str) -> dict:
            return {"chrom": chrom, "seq_start": start, "bases": bases}

        repeat = "ACGT" * 3000
        return [
            *(
                make_chunk("chr1", 60_000 + i, repeat[i : i + 700])
                for i in range(0, 12_000, 650)
            ),
            *(
                make_chunk(chrom, -5, "a" * 106 + "CG" * 20)
                for chrom in ("1", "21", "chrX", "chr")
            ),
            *(make_chunk("21", 90, bases) for bases in ("", "AAT", "AAAAAAAAAAACGNRé")),
            make_chunk("X", 65_530, "GGGGGGCGG"),
        ]

    def indel_calls(self) -> list[dict]:
        def make_call() -> dict:
            start = self.random.randrange(60_000, 72_010)
            bases = ("ACGT" * 5)[start % 4 :]
            alleles = [
                bases[: self.random.choice([0, 1, 1, 2, 5, 6, 9])] or "-"
                for _ in range(2)
            ]
            return dict(
                zip(self.key(), ("1", str(start), alleles[0].lower(), alleles[1]))
            )

        return [*(make_call() for _ in range(80)), *(self.key() for _ in range(80))]

    def field(self, name: str, dtype: str) -> str:
        lower_name = name.lower()
        if dtype == "date":
            values = ["2024-02-29", "2023-02-29", "2024", "soon"]
        elif dtype in ("float", "double"):
            values = [*REALS, "NA"]
        elif dtype != "string" or any(
            word in lower_name for word in ("start", "end", "stop", "pos")
        ):
            values = [*POSITIONS, "3000000000", "5-9", "chr1"]
        elif name.startswith("#Entrez"):
            values = ["12_ABC", "12_AB_C", "12", "_", "."]
        elif name == "Phenotypes":
            values = [
                "DM[a,b]~DM?[]~DP[c",
                "DP[x]~~DP[ y,]~DFP~FP[]~R[é]~Z[z]",
                "DM, R,",
                ".",
            ]
        elif name == "vcf_id":
            values = ["chr1-100-A-G", "X-1.5--.", "-x-A", "2-7-A-G-extra", "7", "."]
        elif "chr" in lower_name:
            values = CHROMOSOMES
        else:
            values = GENES if "gene" in lower_name else TEXTS
        return self.pick(values) or ""

    def line(self, fields: Sequence[str], separator: str, quoting: bool = True) -> str:
        def format_field(text: str) -> str:
            needs_quotes = any(char in text for char in (separator, '"', "\n"))
            if quoting and (needs_quotes or self.random.random() < 0.05):
                return '"' + text.replace('"', '""') + '"'
            return text

        return separator.join(map(format_field, fields))

    def file_lines(self, table: Table, num_records: int) -> list[str]:
        dialect, lines = table.text, []
        if dialect.comment:
            lines += ["# a remark"] * self.random.randrange(3)
        if dialect.header:
            names = (
                f'"{name}"' if dialect.separator in name else name
                for name in table.columns
            )
            lines.append(dialect.separator.join(names))
        for _ in range(num_records):
            fields = [
                *(self.field(name, dtype) for name, dtype in table.columns.items()),
                "surplus",
            ]
            num_fields = len(table.columns) + self.random.choice([0] * 8 + [-1, 1])
            lines.append(
                self.line(fields[:num_fields], dialect.separator, dialect.quoting)
            )
        return [*lines, "", " \t ", *(["#end"] if dialect.comment else [])]

    def release_lines(self) -> list[dict]:
        rows = []
        for name in LINE_DATASETS:
            for table in find_dataset(name).tables:
                for shard, num_records in (("1", 40), ("21", 5), ("Y", 3), ("5", 0)):
                    filename = (
                        f"é (1)_chr{shard}.tsv" if table.files == "*" else table.files
                    )
                    path = f"{name}/v{shard}/{filename.replace('*', '.gz')}"
                    rows += [
                        {
                            "file_path": path,
                            "dataset": name,
                            "line_no": line_no,
                            "line_text": line,
                        }
                        for line_no, line in enumerate(
                            self.file_lines(table, num_records), start=1
                        )
                    ]
        return rows

    def packed_files(self) -> dict[str, bytes]:
        def make_content(table: Table) -> bytes:
            unquoted_table = replace(table, text=replace(table.text, quoting=False))
            return "\r\n".join(self.file_lines(unquoted_table, 25)).encode()

        def make_archive(*tables: Table) -> bytes:
            member_names = (
                "./" + table.files.replace("*", "é (1)") for table in tables
            )
            return make_tar(dict(zip(member_names, map(make_content, tables))))

        archives = {
            "hgmd/old.tar": make_archive(
                *find_dataset("hgmd_release", version="HGMD2023Q3").tables
            ),
            "hgmd/new.tar": make_archive(*find_dataset("hgmd_release").tables),
            "panelapp/a.tar": make_archive(*find_dataset("panelapp").tables),
            "hpo/a.tar": make_archive(
                *find_dataset("hpo_tables").tables,
                *find_dataset("hpo_annotations").tables,
            ),
        }
        compressed = {
            f"{path}.gz": gzip.compress(data) for path, data in archives.items()
        }
        compressed["green_db/a.bed.bgz"] = block_gzip(
            make_content(find_dataset("green_db").tables[0])
        )
        truncated = {
            path.replace("/", "/cut_"): data[:-40] for path, data in compressed.items()
        }
        return archives | compressed | truncated

    def release_files(self) -> list[dict]:
        files = {"clinmave/v1/README.txt": ["not a table"]}
        for name in ("variants_AB1.csv", "variants_variants_é (1).csv", "other.csv"):
            files[f"clinmave/v1/{name}"] = self.file_lines(
                find_dataset("clinmave").tables[0], 30
            )
        headers = {
            "P1": "residue,A,C",
            "P2-2": "C,U,residue,A",
            "P3 (é)": "residue,A",
            "P4": "A",
        }
        for protein, header in headers.items():
            columns = header.split(",")
            choices = [
                ["M 1", "K 2", "."] if name == "residue" else REALS for name in columns
            ]
            records = [
                ",".join(self.pick(values) or "" for values in choices)
                for _ in range(12)
            ]
            files[f"esm_scores/{protein}_LLR.csv"] = [
                header,
                *records,
                "M 1",
                "M 1,1,2,3,4,5",
            ]
        (submissions,) = find_dataset("gencc").tables
        notes = ["two\nlines", "cr\r\nlf\r", '""\n\n\t"', "\n", ""]
        partly_quoted = [
            *self.file_lines(submissions, 10),
            *(
                self.line(["u", "g", "d", "c", "s", "2020-01-02", note], "\t")
                for note in notes
            ),
        ]
        all_quoted = io.StringIO()
        writer = csv.writer(all_quoted, delimiter="\t", quoting=csv.QUOTE_ALL)
        writer.writerows(
            [submissions.columns, *([*"ugdcs", "2020-01-02", note] for note in notes)]
        )
        multiline_files = {
            "gencc/lf.tsv": "\n".join(partly_quoted).encode(),
            "gencc/crlf.tsv": all_quoted.getvalue().encode(),
        }
        for folder, separator in (("Comma", ","), ("pipe", "|"), ("~", "~")):
            header = "sample_id gene read¦depth allele¦fraction passed collected note".split()
            fraction = "1" if folder == "~" else "0.5"
            calls = [
                ["S1", "AB1", "7", fraction, "TRUE", "2024-02-29", note]
                for note in TEXTS
            ]
            lines = [
                self.line(fields, separator) for fields in [header, *calls, ["S2"]]
            ]
            files[f"generic/{folder}/calls.txt"] = [
                line.replace("¦", " ") for line in lines
            ]
        text_files = {
            path: self.random.choice(["\n", "\r\n"]).join(lines).encode()
            for path, lines in files.items()
        }
        return [
            {"file_path": path, "dataset": path.partition("/")[0], "file_bytes": data}
            for path, data in (
                text_files | multiline_files | self.packed_files()
            ).items()
        ]


def write_edge_case_tables(table_root: Path, seed: int) -> str:
    """Write each landing table as two randomly ordered part files, adding duplicates to most."""
    generator = EdgeCaseRowGenerator(seed)
    for name in SCHEMAS:
        rows = getattr(generator, name)()
        if name not in (
            "gene_records",
            "phenotype_terms",
            "release_lines",
            "release_files",
        ):
            rows += rows[::9]
        generator.random.shuffle(rows)
        write_landing_table(table_root, name, rows[::2], "0")
        write_landing_table(table_root, name, rows[1::2], "1")
    return str(table_root)
