-- uses: read_calls, clade_report, estimated_abundance, abundance_matrices
SELECT sample_id, count(*) AS n_reads, sum(length)::BIGINT AS n_bases,
       sum(greatest(length - 29, 0))::BIGINT AS kmers_at_30,
       count(*) FILTER (status = 'C') AS classified_reads,
       (SELECT count(*) FROM clade_report WHERE sample_id = c.sample_id) AS report_lines,
       (SELECT count(*) FROM estimated_abundance WHERE sample_id = c.sample_id) AS estimate_rows,
       (SELECT count(*) FROM abundance_matrices
        WHERE sample_id = c.sample_id AND taxon_rank = 'species' AND abundance > 0)
           AS species_detected
FROM read_calls c GROUP BY sample_id
