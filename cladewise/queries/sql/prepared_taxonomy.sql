WITH RECURSIVE lettered AS (
    SELECT *, CASE
        WHEN taxon_rank = 'superkingdom' THEN 'D'
        WHEN taxon_rank IN ('domain', 'kingdom', 'phylum', 'class', 'order', 'family', 'genus',
                            'species') THEN upper(taxon_rank[1])
    END AS letter
    FROM taxon_nodes
),
descent AS (
    SELECT taxid, NULL::BIGINT AS parent_taxid, taxon_rank, 0 AS depth, 'R' AS letter, 0 AS steps
    FROM taxon_nodes
    WHERE taxid = (SELECT min(taxid) FROM taxon_nodes WHERE taxid = parent_taxid)
    UNION ALL
    SELECT child.taxid, child.parent_taxid, child.taxon_rank, parent.depth + 1,
           coalesce(child.letter, parent.letter), if(child.letter IS NULL, parent.steps + 1, 0)
    FROM descent parent
    JOIN lettered child ON child.parent_taxid = parent.taxid AND child.taxid != parent.taxid
)
SELECT taxid, parent_taxid, taxon_rank, depth,
       (SELECT min(name_txt) FROM taxon_names n
        WHERE n.taxid = descent.taxid AND name_class = 'scientific name') AS taxon_name,
       concat(letter, nullif(steps, 0)) AS rank_code
FROM descent
