-- Every stored row of lake_files.
SELECT * FROM lake_files
