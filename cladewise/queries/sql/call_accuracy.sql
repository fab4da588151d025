-- uses: read_calls, prepared_taxonomy, taxonomy_closure
SELECT l.taxid AS true_taxid, length // 10 * 10 AS length_bin, count(*) AS n_reads,
       count(below.taxid) AS n_exact, count(*) FILTER (above.distance > 0) AS n_ancestor,
       count(*) FILTER (status = 'U') AS n_unclassified,
       count(*) FILTER (status = 'C' AND below.taxid IS NULL AND above.taxid IS NULL) AS n_wrong
FROM read_calls c JOIN read_labels l USING (record_id)
LEFT JOIN taxonomy_closure below ON below.taxid = c.taxid AND below.ancestor_taxid = l.taxid
LEFT JOIN taxonomy_closure above ON above.taxid = l.taxid AND above.ancestor_taxid = c.taxid
WHERE l.taxid IN (SELECT taxid FROM prepared_taxonomy)
GROUP BY ALL
