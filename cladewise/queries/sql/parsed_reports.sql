WITH complete AS (
    SELECT DISTINCT * REPLACE (ltrim(taxon_name, ' ') AS taxon_name),
           (length(regexp_extract(taxon_name, '^ *')) // 2)::INT AS depth
    FROM clade_reports
    WHERE clade_reads IS NOT NULL AND direct_reads IS NOT NULL AND rank_code IS NOT NULL
      AND taxid IS NOT NULL AND taxon_name IS NOT NULL
)
SELECT *, (SELECT arg_max(taxid, line_no) FROM complete above
           WHERE above.run_id = line.run_id AND above.sample_id = line.sample_id
             AND above.depth = line.depth - 1 AND above.line_no < line.line_no) AS parent_taxid
FROM complete line
