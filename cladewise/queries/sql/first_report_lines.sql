-- The first line of each stored report and taxid.
SELECT * FROM clade_reports WHERE taxid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, sample_id, taxid ORDER BY line_no) = 1
