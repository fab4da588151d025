-- uses: prepared_taxonomy, taxonomy_closure
WITH nearest AS (
    SELECT c.taxid, taxon_rank, ancestor_taxid, taxon_name AS ancestor_name
    FROM taxonomy_closure c JOIN prepared_taxonomy a ON a.taxid = ancestor_taxid
    QUALIFY row_number() OVER (PARTITION BY c.taxid, taxon_rank ORDER BY distance) = 1
),
wanted AS (
    SELECT taxid, unnest(['phylum', 'class', 'order', 'family', 'genus', 'species']) AS taxon_rank
    FROM prepared_taxonomy
)
SELECT taxid, taxon_rank, upper(taxon_rank[1]) AS rank_code, ancestor_taxid, ancestor_name
FROM wanted LEFT JOIN nearest USING (taxid, taxon_rank)
