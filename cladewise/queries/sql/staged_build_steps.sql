-- uses: build_plan, library_contigs, library_indexes, library_distributions
WITH stored AS (
    SELECT build_name, 'add' AS step, genome, 1 AS n FROM library_contigs
    UNION ALL SELECT build_name, 'index', '-', 1 FROM library_indexes
    UNION ALL SELECT build_name, 'distribution', '-', 1
              FROM library_distributions WHERE read_len = 50
    UNION ALL SELECT build_name, unnest(['index', 'distribution']), '-', 0 FROM library_builds
)
SELECT build_name, step, genome,
       if(build_name = 'standard' AND step != 'distribution', 1, 2) AS done_in,
       sum(n)::BIGINT AS n_rows
FROM stored WHERE build_name IN (SELECT build_name FROM build_plan WHERE build_ready)
GROUP BY ALL
