-- uses: read_calls, taxon_hits, minimizer_runs, taxonomy_closure
WITH supports AS (
    SELECT record_id, ancestor_taxid, sum(hit_kmers) AS support
    FROM taxon_hits JOIN taxonomy_closure USING (taxid) GROUP BY ALL
),
totals AS (
    SELECT record_id, sum(n_kmers) AS total
    FROM minimizer_runs WHERE minimizer IS NOT NULL GROUP BY ALL
),
moved AS (
    SELECT record_id, arg_max(ancestor_taxid, ancestor_depth) AS confident
    FROM read_calls JOIN taxonomy_closure USING (taxid)
    JOIN supports USING (record_id, ancestor_taxid) JOIN totals USING (record_id)
    WHERE 2 * support >= total GROUP BY ALL
)
SELECT record_id, sample_id, read_id, if(confident IS NULL, 'U', 'C') AS status,
       coalesce(confident, 0) AS taxid, length
FROM read_calls LEFT JOIN moved USING (record_id)
