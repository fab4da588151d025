-- uses: library_indexes, minimizer_index, taxonomy_closure
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY minimizer) AS n_entries
    FROM library_indexes WHERE build_name IN ('standard', 'extended')
),
common AS (
    SELECT minimizer, ancestor_taxid, ancestor_depth, n_entries
    FROM entries JOIN taxonomy_closure USING (taxid)
    GROUP BY ALL HAVING count(*) = n_entries
),
merged AS (
    SELECT minimizer, arg_max(ancestor_taxid, ancestor_depth) AS new_taxid FROM common GROUP BY ALL
)
SELECT minimizer, if(taxid IS NULL, 'insert', 'update') AS action, taxid AS old_taxid, new_taxid
FROM merged LEFT JOIN minimizer_index USING (minimizer)
WHERE taxid IS DISTINCT FROM new_taxid
