-- The estimates at four ranks for all of those reports.
-- uses: estimation_inputs, library_distributions, parsed_distributions, prepared_taxonomy
WITH entries AS (
    SELECT if(read_len = 50, 'workflow', 'batch') AS job, '' AS run_id, genome_taxid, mapped_taxid,
           n_mapped, n_total
    FROM library_distributions WHERE build_name = 'standard'
    UNION ALL
    SELECT 'stored', run_id, genome_taxid, mapped_taxid, n_mapped, n_total
    FROM parsed_distributions WHERE read_len = 50
),
totals AS (
    SELECT job, run_id, ancestor_taxid AS node, sum(n_total) AS n_total
    FROM (SELECT job, run_id, genome_taxid AS taxid, max(n_total) AS n_total
          FROM entries GROUP BY ALL)
    JOIN taxonomy_closure USING (taxid)
    GROUP BY ALL
),
chances AS (
    SELECT job, run_id, node, mapped_taxid, n_mapped / n_total AS p
    FROM (SELECT job, run_id, ancestor_taxid AS node, mapped_taxid, sum(n_mapped) AS n_mapped
          FROM entries JOIN taxonomy_closure ON taxid = genome_taxid GROUP BY ALL)
    JOIN totals USING (job, run_id, node)
),
staying AS (
    SELECT job, run_id, node, nullif(sum(p), 0) AS u
    FROM chances JOIN taxonomy_closure ON taxid = mapped_taxid AND ancestor_taxid = node
    GROUP BY ALL
),
kept AS (
    SELECT job, run_id, sample_id, taxon_rank, taxon_name, taxid AS node, clade_reads AS n
    FROM estimation_inputs JOIN prepared_taxonomy USING (taxid)
    WHERE taxon_rank IN ('phylum', 'family', 'genus', 'species') AND clade_reads >= min_reads
),
claims AS (
    SELECT job, run_id, sample_id, taxon_rank, node, mapped_taxid AS taxid,
           p * n / coalesce(u, 1) AS claim
    FROM kept JOIN chances USING (job, run_id, node) LEFT JOIN staying USING (job, run_id, node)
    JOIN taxonomy_closure c ON c.taxid = node AND ancestor_taxid = mapped_taxid AND distance > 0
    WHERE p > 0
),
shares AS (
    SELECT job, run_id, sample_id, node, direct_reads * claim
               / sum(claim) OVER (PARTITION BY job, run_id, sample_id, taxon_rank, taxid) AS share
    FROM claims JOIN estimation_inputs USING (job, run_id, sample_id, taxid)
),
added AS (
    SELECT job, run_id, sample_id, taxon_rank, taxon_name, node AS taxonomy_id,
           upper(taxon_rank[1]) AS taxonomy_lvl, n AS kraken_assigned_reads,
           coalesce(sum(share), 0) AS added_reads
    FROM kept LEFT JOIN shares USING (job, run_id, sample_id, node)
    GROUP BY ALL
)
SELECT *, kraken_assigned_reads + added_reads AS new_est_reads,
       new_est_reads / sum(new_est_reads) OVER (PARTITION BY job, run_id, sample_id, taxon_rank)
           AS fraction_total_reads
FROM added
