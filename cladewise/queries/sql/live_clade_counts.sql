-- uses: reads, read_calls, taxonomy_closure
SELECT c.sample_id, coalesce(ancestor_taxid, 0) AS taxid,
       count(*) FILTER (coalesce(distance, 0) = 0) AS direct_reads, count(*) AS clade_reads,
       min(sequenced_at) AS first_seen
FROM read_calls c JOIN reads USING (record_id) LEFT JOIN taxonomy_closure USING (taxid)
GROUP BY c.sample_id, ancestor_taxid
