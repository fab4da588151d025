-- uses: contigs, accession_map
WITH tagged AS (
    SELECT *, try_cast(regexp_extract(header, '\|kraken:taxid\|([0-9]{1,15})([^0-9]|$)', 1)
                       AS BIGINT) AS tag
    FROM contigs
)
SELECT contig_id, genome, seq_id, coalesce(tag, m.taxid) AS taxid,
       CASE WHEN tag IS NOT NULL THEN 'tag' WHEN m.taxid IS NOT NULL THEN 'accession' ELSE 'none'
       END AS found_by,
       coalesce(tag, m.taxid) = g.taxid AS agrees
FROM tagged
LEFT JOIN accession_map m ON accession_version = seq_id
LEFT JOIN genomes g USING (genome)
