-- cluster_sizes: DuckDB statement of the same result, over the tables as views.
WITH asg AS (
    SELECT DISTINCT id AS meter_id, cluster FROM meter_labels
)
SELECT cluster, CAST(COUNT(DISTINCT meter_id) AS BIGINT) AS n_meters FROM asg GROUP BY cluster
