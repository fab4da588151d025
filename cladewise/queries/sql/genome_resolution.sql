-- uses: library_contigs, kmer_minimizers, minimizer_index, taxonomy_closure, prepared_taxonomy
WITH counts AS (
    SELECT genome, i.taxid, taxon_rank, distance AS steps_up,
           count(DISTINCT minimizer) AS n_minimizers, count(*) AS n_kmers
    FROM library_contigs own JOIN kmer_minimizers ON kind = 'contig' AND id = contig_id
    JOIN minimizer_index i USING (minimizer)
    JOIN taxonomy_closure c ON c.taxid = own.taxid AND ancestor_taxid = i.taxid
    JOIN prepared_taxonomy node ON node.taxid = i.taxid
    WHERE build_name = 'standard'
    GROUP BY ALL
)
SELECT *, n_kmers / sum(n_kmers) OVER (PARTITION BY genome) AS kmer_fraction FROM counts
