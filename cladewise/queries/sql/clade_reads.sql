-- uses: reads, read_calls, taxonomy_closure, ancestors_at_ranks
SELECT record_id, c.sample_id, read_name, taxid, seq, qual
FROM read_calls c JOIN reads USING (record_id) JOIN taxonomy_closure USING (taxid)
WHERE ancestor_taxid = (SELECT ancestor_taxid FROM genomes JOIN ancestors_at_ranks USING (taxid)
                        WHERE genome = 'fowl_ref' AND taxon_rank = 'family')
