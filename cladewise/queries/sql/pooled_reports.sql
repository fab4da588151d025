-- uses: first_report_lines, taxonomy_closure, prepared_taxonomy
WITH clades AS (
    SELECT run_id, ancestor_taxid AS taxid,
           sum(if(distance = 0, line.direct_reads, 0))::BIGINT AS direct_reads,
           sum(line.direct_reads)::BIGINT AS clade_reads, count(DISTINCT sample_id) AS n_samples
    FROM first_report_lines line JOIN taxonomy_closure USING (taxid)
    WHERE line.direct_reads > 0 GROUP BY run_id, ancestor_taxid
)
SELECT run_id, taxid, rank_code, taxon_name, direct_reads, clade_reads, n_samples,
       100 * clade_reads / sum(direct_reads) OVER (PARTITION BY run_id) AS pct_classified
FROM clades JOIN prepared_taxonomy USING (taxid)
