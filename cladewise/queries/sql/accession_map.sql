SELECT accession_version, taxid, source_file,
       count(DISTINCT taxid) OVER (PARTITION BY accession_version) AS n_taxids,
       taxid IN (SELECT taxid FROM taxon_nodes) AS known
FROM accession_taxids
WHERE taxid != 0
QUALIFY row_number() OVER (PARTITION BY accession_version ORDER BY source_file, taxid) = 1
