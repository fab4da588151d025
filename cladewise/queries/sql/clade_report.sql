-- uses: live_clade_counts, prepared_taxonomy
WITH RECURSIVE nodes AS (FROM live_clade_counts LEFT JOIN prepared_taxonomy USING (taxid)),
descent AS (
    SELECT sample_id, taxid, [(taxid != 0)::BIGINT] AS path FROM nodes WHERE parent_taxid IS NULL
    UNION ALL
    SELECT child.sample_id, child.taxid, path || [-clade_reads, child.taxid]
    FROM descent parent
    JOIN nodes child ON child.sample_id = parent.sample_id AND parent_taxid = parent.taxid
)
SELECT sample_id, (row_number() OVER (PARTITION BY sample_id ORDER BY path))::INT AS line_no,
       100 * clade_reads / sum(direct_reads) OVER (PARTITION BY sample_id) AS pct,
       clade_reads, direct_reads, coalesce(rank_code, 'U') AS rank_code, taxid,
       if(taxid = 0, 'unclassified', taxon_name) AS taxon_name, coalesce(depth, 0) AS depth
FROM nodes JOIN descent USING (sample_id, taxid)
