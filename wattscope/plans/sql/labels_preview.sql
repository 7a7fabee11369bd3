-- labels_preview: DuckDB statement of the same result, over the tables as views.
WITH lab AS (
    SELECT DISTINCT CAST(a.id AS BIGINT) AS id, CAST(m.label AS INTEGER) AS label, CAST(a.cluster AS INTEGER) AS cluster
    FROM (SELECT DISTINCT id, cluster FROM meter_labels) a LEFT JOIN segment_labels m USING (cluster)
)
SELECT CAST(row_number() OVER (ORDER BY id, cluster) AS INTEGER) AS position, id, label, cluster FROM lab ORDER BY id, cluster LIMIT 5
