-- Every read's hit taxa and their scores in the standard and the extended build.
-- uses: minimizer_runs, library_indexes, taxonomy_closure
WITH hits AS (
    SELECT build_name, record_id, sample_id, taxid, sum(n_kmers)::BIGINT AS hit_kmers,
           count(*) AS hit_groups
    FROM minimizer_runs JOIN library_indexes USING (minimizer)
    WHERE build_name IN ('standard', 'extended')
    GROUP BY ALL
)
SELECT hit.*, sum(other.hit_kmers)::BIGINT AS path_score
FROM hits hit JOIN taxonomy_closure USING (taxid)
JOIN hits other ON other.build_name = hit.build_name AND other.record_id = hit.record_id
               AND other.taxid = ancestor_taxid
GROUP BY ALL
