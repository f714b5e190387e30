-- Tables of database hadoop_cat.db, by name within it.
SELECT DISTINCT substr(table_name, length('hadoop_cat.db.') + 1) AS tableName
FROM table_details WHERE starts_with(table_name, 'hadoop_cat.db.')
