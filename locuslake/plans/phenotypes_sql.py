"""DuckDB reference queries for the phenotype jobs."""

PHENOTYPE_ANCESTORS = """
    WITH RECURSIVE edges AS (
        SELECT * FROM (
            SELECT term_id AS child, unnest(string_split(nullif(parent_ids, ''), '|')) AS parent
            FROM phenotype_terms)
        WHERE parent IN (SELECT term_id FROM phenotype_terms)),
    paths(term_id, ancestor_id, distance) AS (
        SELECT term_id, term_id, 0 FROM phenotype_terms
        UNION SELECT term_id, parent, distance + 1 FROM paths JOIN edges ON ancestor_id = child
        WHERE distance < (SELECT count(*) FROM phenotype_terms))
    SELECT term_id, ancestor_id, min(distance) AS distance FROM paths GROUP BY ALL"""

PHENOTYPE_INFORMATION_CONTENT = f"""
    WITH reached AS (
        SELECT gene_id, ancestor_id AS term_id, distance
        FROM gene_phenotypes JOIN ({PHENOTYPE_ANCESTORS}) USING (term_id))
    SELECT term_id, count(DISTINCT gene_id) FILTER (distance = 0) AS direct_genes,
        count(DISTINCT gene_id) AS total_genes,
        ln((SELECT count(DISTINCT gene_id) FROM reached) / nullif(total_genes, 0))
            AS information_content
    FROM phenotype_terms LEFT JOIN reached USING (term_id) GROUP BY term_id"""

SIMILAR_GENES = """
    WITH terms AS (
        SELECT *, count(*) OVER (PARTITION BY gene_id) AS size
        FROM (SELECT DISTINCT gene_id, term_id FROM gene_phenotypes WHERE term_id NOT IN ('', '-'))
        QUALIFY size >= 5)
    SELECT a.gene_id AS gene_a, b.gene_id AS gene_b, count(*) AS shared_terms,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM terms a JOIN terms b ON a.term_id = b.term_id AND a.gene_id < b.gene_id
    GROUP BY a.gene_id, b.gene_id, a.size, b.size HAVING similarity >= 0.5"""
