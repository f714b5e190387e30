-- Page 1 of 10 of lake_folders by folder as JSON records.
SELECT folder, CAST(json_object('folder', folder, 'format', format, 'stage', stage) AS VARCHAR) AS record
FROM lake_folders ORDER BY folder LIMIT 10
