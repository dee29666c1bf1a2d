-- Rows per extract with the table's column facts.
SELECT disease, year, count(*) AS rows,
    CAST((SELECT count(*) FROM (DESCRIBE notifications)) AS INTEGER) AS column_count,
    (SELECT list(column_name) FROM (SELECT column_name FROM (DESCRIBE notifications) LIMIT 10)) AS first_columns,
    (SELECT count(*) > 0 FROM (DESCRIBE notifications) WHERE column_name = 'location') AS has_key
FROM notifications GROUP BY disease, year
