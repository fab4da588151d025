-- uses: reads, kmer_minimizers, minimizer_index
WITH labelled AS (
    SELECT id AS record_id, pos, if(minimizer IS NULL, 'A', coalesce(taxid, 0)::VARCHAR) AS label
    FROM kmer_minimizers LEFT JOIN minimizer_index USING (minimizer) WHERE kind = 'read'
),
items AS (
    SELECT record_id, min(pos) AS pos, label || ':' || count(*) AS item
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY record_id, label ORDER BY pos) AS island
          FROM labelled)
    GROUP BY record_id, label, island
)
SELECT record_id, sample_id, coalesce(string_agg(item, ' ' ORDER BY pos), '0:0') AS hit_list
FROM reads LEFT JOIN items USING (record_id)
GROUP BY ALL
