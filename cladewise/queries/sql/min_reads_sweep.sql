-- uses: first_report_lines
WITH ranks AS (
    SELECT DISTINCT run_id, sample_id, unnest(['P', 'C', 'O', 'F', 'G', 'S']) AS rank_code
    FROM clade_reports
)
SELECT run_id, sample_id, rank_code, min_reads,
       count(*) FILTER (clade_reads >= min_reads) AS taxa_kept,
       sum(if(clade_reads >= min_reads, clade_reads, 0))::BIGINT AS reads_kept,
       count(*) FILTER (clade_reads < min_reads) AS taxa_dropped,
       sum(if(clade_reads < min_reads, clade_reads, 0))::BIGINT AS reads_dropped
FROM (SELECT *, unnest([0, 10, 100]) AS min_reads FROM ranks)
LEFT JOIN (FROM first_report_lines WHERE clade_reads > 0) USING (run_id, sample_id, rank_code)
GROUP BY ALL
