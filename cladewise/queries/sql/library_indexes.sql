-- Every build's index: the deepest node above all taxa that contain a minimizer.
-- uses: library_contigs, kmer_minimizers, taxonomy_closure
WITH holders AS (
    SELECT *, count(*) OVER (PARTITION BY build_name, minimizer) AS n_taxa
    FROM (SELECT DISTINCT build_name, minimizer, taxid
          FROM library_contigs JOIN kmer_minimizers ON kind = 'contig' AND id = contig_id
          WHERE minimizer IS NOT NULL)
),
common AS (
    SELECT build_name, minimizer, ancestor_taxid, ancestor_depth, n_taxa
    FROM holders JOIN taxonomy_closure USING (taxid)
    GROUP BY ALL HAVING count(*) = n_taxa
)
SELECT build_name, minimizer, arg_max(ancestor_taxid, ancestor_depth) AS taxid
FROM common GROUP BY ALL
