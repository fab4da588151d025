-- uses: prepared_taxonomy, taxonomy_closure
WITH lines AS (
    SELECT *,
           clade_reads IS NOT NULL AND direct_reads IS NOT NULL AND taxid IS NOT NULL AS complete,
           complete AND row_number() OVER (PARTITION BY run_id, sample_id, taxid, complete
                                           ORDER BY line_no) = 1 AS kept,
           taxid IN (SELECT taxid FROM prepared_taxonomy) AS in_tree
    FROM (SELECT DISTINCT * FROM clade_reports)
),
sums AS (
    SELECT run_id, sample_id, ancestor_taxid AS taxid, sum(direct_reads) AS summed
    FROM lines JOIN taxonomy_closure USING (taxid) WHERE kept
    GROUP BY run_id, sample_id, ancestor_taxid
),
counts AS (
    SELECT run_id, sample_id, count(*) AS n_lines, count(*) FILTER (NOT complete) AS n_incomplete,
           count(*) FILTER (complete AND NOT kept) AS n_repeated,
           count(*) FILTER (kept AND taxid != 0 AND NOT in_tree) AS n_unknown,
           count(*) FILTER (kept AND clade_reads != summed) AS n_unbalanced
    FROM lines LEFT JOIN sums USING (run_id, sample_id, taxid) GROUP BY ALL
)
SELECT *, greatest(n_incomplete, n_repeated, n_unknown, n_unbalanced) = 0 AS passed FROM counts
