-- uses: library_hits
SELECT * EXCLUDE (build_name) FROM library_hits WHERE build_name = 'standard'
