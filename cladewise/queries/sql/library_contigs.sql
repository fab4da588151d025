-- The contigs of every build's genomes whose taxid is in the tree.
-- uses: contigs, build_plan
SELECT build_name, genome, taxid, contig_id, length
FROM build_plan JOIN contigs USING (genome) WHERE status = 'ok'
