WITH shares AS (SELECT primary_key, partition_id, count(*) AS sent FROM accepted GROUP BY ALL), homes AS (
    SELECT primary_key, first(partition_id ORDER BY sent DESC, partition_id) AS main_partition FROM shares GROUP BY 1
)
SELECT primary_key, count(*) AS delivery_count, count(DISTINCT partition_id) AS partition_count, main_partition,
       count(*) FILTER (partition_id <> main_partition) AS stray_count,
       count(*) FILTER (partition_key IS DISTINCT FROM primary_key) AS wrong_key_count
FROM accepted JOIN homes USING (primary_key)
GROUP BY primary_key, main_partition HAVING partition_count > 1 OR wrong_key_count > 0
