-- uses: first_report_lines, parsed_distributions
WITH RECURSIVE links AS (
    SELECT line.run_id, sample_id, taxid, genome_taxid, direct_reads, n_mapped / n_total AS p
    FROM first_report_lines line
    JOIN parsed_distributions d ON d.run_id = line.run_id AND mapped_taxid = taxid
    WHERE read_len = 50 AND taxid != 0 AND direct_reads > 0 AND n_mapped > 0
),
totals AS (
    SELECT run_id, sample_id, sum(direct_reads) AS total
    FROM (SELECT DISTINCT run_id, sample_id, taxid, direct_reads FROM links) GROUP BY ALL
),
shares AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY run_id, sample_id) AS share, 0 AS iteration
    FROM (SELECT DISTINCT run_id, sample_id, genome_taxid FROM links)
    UNION ALL
    SELECT run_id, sample_id, genome_taxid, sum(received / total), iteration + 1
    FROM (SELECT *, direct_reads * share * p
                    / sum(share * p) OVER (PARTITION BY run_id, sample_id, taxid) AS received
          FROM shares JOIN links USING (run_id, sample_id, genome_taxid) WHERE iteration < 20)
    JOIN totals USING (run_id, sample_id)
    GROUP BY ALL
)
SELECT run_id, sample_id, genome_taxid, share, share * total AS est_reads
FROM shares JOIN totals USING (run_id, sample_id) WHERE iteration = 20
