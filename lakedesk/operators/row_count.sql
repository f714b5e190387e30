-- Stored rows of lake_files.
SELECT count(*) AS total_rows FROM lake_files
