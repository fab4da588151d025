-- uses: build_plan, library_contigs, library_indexes, library_distributions, taxonomy_closure
WITH nodes AS (
    SELECT DISTINCT build_name, ancestor_taxid AS taxid
    FROM build_plan JOIN taxonomy_closure USING (taxid) WHERE build_ready
)
SELECT build_name, taxid, taxon_name,
       (SELECT count(*) FROM library_contigs c
        WHERE c.build_name = n.build_name AND c.taxid = n.taxid) AS n_contigs,
       (SELECT count(*) FROM library_indexes i
        WHERE i.build_name = n.build_name AND i.taxid = n.taxid) AS n_minimizers,
       (SELECT coalesce(sum(n_mapped), 0)::BIGINT FROM library_distributions d
        WHERE d.build_name = n.build_name AND mapped_taxid = n.taxid AND read_len = 50) AS n_windows
FROM nodes n JOIN prepared_taxonomy USING (taxid)
