-- uses: library_indexes
SELECT minimizer, taxid FROM library_indexes WHERE build_name = 'standard'
