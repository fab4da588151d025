-- uses: contigs, prepared_taxonomy
WITH members AS (SELECT DISTINCT build_name, unnest(includes) AS genome FROM library_builds),
files AS (SELECT genome, count(DISTINCT file_path) AS n_files FROM contigs GROUP BY genome),
checked AS (
    SELECT build_name, m.genome, accession, taxid, coalesce(f.n_files, 0) AS n_files, CASE
        WHEN g.genome IS NULL THEN 'not_in_catalogue'
        WHEN f.n_files IS NULL THEN 'no_fasta'
        WHEN taxid IN (SELECT taxid FROM prepared_taxonomy) THEN 'ok'
        ELSE 'bad_taxid'
    END AS status
    FROM members m
    LEFT JOIN genomes g ON g.genome = m.genome
    LEFT JOIN files f ON f.genome = m.genome
    WHERE m.genome IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY genome) AS n_builds,
       bool_and(status = 'ok') OVER (PARTITION BY build_name) AS build_ready
FROM checked
