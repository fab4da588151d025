-- uses: contigs, kmer_minimizers
WITH sets AS (
    SELECT genome, list(DISTINCT minimizer) AS minimizers
    FROM contigs JOIN kmer_minimizers ON kind = 'contig' AND id = contig_id
    WHERE minimizer IS NOT NULL GROUP BY genome
)
SELECT a.genome AS genome_a, b.genome AS genome_b, len(a.minimizers) AS n_a,
       len(b.minimizers) AS n_b, len(list_intersect(a.minimizers, b.minimizers)) AS n_shared,
       n_shared / (n_a + n_b - n_shared) AS jaccard
FROM sets a JOIN sets b ON a.genome < b.genome
