-- Every lake_folders row twice.
SELECT folder, format, stage FROM lake_folders
UNION ALL
SELECT folder, format, stage FROM lake_folders
