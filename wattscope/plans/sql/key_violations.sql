-- key_violations: DuckDB statement of the same result, over the tables as views.
SELECT 'meter_labels' AS table_name, CAST(id AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT (id, label, cluster)) AS BIGINT) AS n_distinct_rows
FROM meter_labels GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'segment_labels', CAST(cluster AS BIGINT), CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(DISTINCT (cluster, label, segment)) AS BIGINT)
FROM segment_labels GROUP BY cluster HAVING COUNT(*) > 1
