-- uses: prepared_taxonomy
WITH RECURSIVE ascent AS (
    SELECT taxid, taxid AS ancestor_taxid, 0 AS distance, depth AS ancestor_depth
    FROM prepared_taxonomy
    UNION ALL
    SELECT ascent.taxid, node.parent_taxid, distance + 1, ancestor_depth - 1
    FROM ascent JOIN prepared_taxonomy node ON node.taxid = ancestor_taxid
    WHERE node.parent_taxid IS NOT NULL
)
SELECT * FROM ascent
