-- uses: library_distributions
SELECT * EXCLUDE (build_name) FROM library_distributions
WHERE build_name = 'standard' AND read_len = 50
