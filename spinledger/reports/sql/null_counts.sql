WITH cell AS (
    SELECT 'store_customer' AS table_name, * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM store_customer) ON COLUMNS(*))
    UNION ALL SELECT 'invoice', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM invoice) ON COLUMNS(*))
    UNION ALL SELECT 'invoice_line', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM invoice_line) ON COLUMNS(*))
    UNION ALL SELECT 'track', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM track) ON COLUMNS(*))
    UNION ALL SELECT 'album', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM album) ON COLUMNS(*))
    UNION ALL SELECT 'artist', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM artist) ON COLUMNS(*))
    UNION ALL SELECT 'genre', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM genre) ON COLUMNS(*))
    UNION ALL SELECT 'employee', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM employee) ON COLUMNS(*))
),
declared AS (
    SELECT DISTINCT table_name, column_name AS name
    FROM information_schema.columns
    WHERE table_name IN ('store_customer', 'invoice', 'invoice_line', 'track', 'album', 'artist', 'genre', 'employee')
)
SELECT table_name, name AS column_name, count(value) AS n_rows, count(*) FILTER (value) AS n_null
FROM declared
LEFT JOIN cell USING (table_name, name)
GROUP BY ALL
