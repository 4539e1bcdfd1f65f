"""Dataset catalog: one factory function per provider release, defining how to load it.

To add a provider, write a factory function and register it here. Differences between releases from
the same provider are exposed as factory parameters.
"""

from collections.abc import Callable

from locuslake.datasets import (
    generic,
    genes,
    hgmd,
    phenotypes,
    proteins,
    regions,
    variants,
)
from locuslake.datasets.spec import Dataset
from locuslake.errors import UnknownDataset

CATALOG: dict[str, Callable[..., Dataset]] = {
    factory.__name__: factory
    for factory in (
        variants.dbnsfp_consensus,
        variants.dbnsfp_variant,
        variants.clinvar,
        variants.intervar,
        variants.gnomad,
        variants.allofus_regeneron,
        variants.annovar_genome,
        variants.cadd_splice,
        variants.mutformer,
        variants.remm,
        variants.clinmave,
        variants.cosmic_noncoding,
        variants.autopvs1,
        variants.alphamissense_hg38,
        variants.alphamissense_isoforms,
        variants.primateai_3d,
        variants.promoterai,
        regions.encode_hmm,
        regions.encode_dnase,
        regions.green_db,
        regions.panelapp,
        regions.panelapp_folder,
        hgmd.hgmd_variant,
        hgmd.hgmd_gene_lite,
        hgmd.hgmd_gene_sorted,
        hgmd.hgmd_release,
        genes.dbnsfp_gene,
        genes.cosmic_gene_census,
        genes.gene_info,
        genes.gene2refseq,
        genes.hgnc,
        genes.midb,
        genes.morbid_genes,
        genes.rvis,
        genes.gencc,
        proteins.esm_scores,
        proteins.alphamissense_scores,
        phenotypes.hpo_annotations,
        phenotypes.hpo_tables,
        phenotypes.olida,
        generic.generic_table,
    )
}


def find_dataset(name: str, /, **options: object) -> Dataset:
    """Look up a dataset by name and build it, passing ``options`` to its factory."""
    if name not in CATALOG:
        raise UnknownDataset(
            f"no dataset {name!r}; choose from {', '.join(sorted(CATALOG))}"
        )
    return CATALOG[name](**options)
