-- uses: read_calls, library_calls, taxonomy_closure
WITH pairs AS (
    SELECT sample_id, before.taxid AS old_taxid, coalesce(later.taxid, 0) AS new_taxid
    FROM read_calls before
    LEFT JOIN (FROM library_calls WHERE build_name = 'extended') later USING (record_id)
)
SELECT pairs.*, CASE
    WHEN old_taxid = new_taxid THEN 'same' WHEN old_taxid = 0 THEN 'gained'
    WHEN new_taxid = 0 THEN 'lost' WHEN up.taxid IS NOT NULL THEN 'up'
    WHEN down.taxid IS NOT NULL THEN 'down' ELSE 'across'
END AS movement, count(*) AS n_reads
FROM pairs
LEFT JOIN taxonomy_closure up ON up.taxid = old_taxid AND up.ancestor_taxid = new_taxid
LEFT JOIN taxonomy_closure down ON down.taxid = new_taxid AND down.ancestor_taxid = old_taxid
GROUP BY ALL
