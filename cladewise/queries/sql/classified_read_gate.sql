WITH counts AS (
    SELECT run_id, sample_id,
           coalesce(first(clade_reads ORDER BY line_no) FILTER (rank_code = 'R' AND taxid = 1), 0)
               AS classified_reads,
           coalesce(first(clade_reads ORDER BY line_no) FILTER (rank_code = 'U'), 0)
               AS unclassified_reads
    FROM clade_reports GROUP BY ALL
)
SELECT *,
       classified_reads / nullif(classified_reads + unclassified_reads, 0) AS classified_fraction,
       if(classified_reads = 0, 'SKIP', 'RUN') AS decision
FROM counts
