-- The calls of the classified reads in the standard and the extended build.
-- uses: library_hits, taxonomy_closure
WITH best AS (
    SELECT build_name, record_id, taxid,
           count(*) OVER (PARTITION BY build_name, record_id, path_score) AS n_best
    FROM library_hits
    WINDOW own AS (PARTITION BY build_name, record_id)
    QUALIFY sum(hit_groups) OVER own >= 2 AND path_score = max(path_score) OVER own
),
common AS (
    SELECT build_name, record_id, ancestor_taxid, ancestor_depth, n_best
    FROM best JOIN taxonomy_closure USING (taxid)
    GROUP BY ALL HAVING count(*) = n_best
)
SELECT build_name, record_id, arg_max(ancestor_taxid, ancestor_depth) AS taxid
FROM common GROUP BY ALL
