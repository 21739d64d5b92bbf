WITH captures AS (
    SELECT DISTINCT event_id, CAST(commit_timestamp AT TIME ZONE 'UTC' AS DATE) AS commit_date,
           epoch_us(commit_timestamp) AS committed, epoch_us(enqueued_time) AS queued, epoch_us(time_generated) AS done
    FROM processed
    WHERE NOT duplicate AND event_id <> 'vehicle_signals-__kafka_smoke__-v0-insert'
      AND commit_timestamp IS NOT NULL AND enqueued_time IS NOT NULL
), durations AS (
    SELECT commit_date, unnest(['publish', 'receive', 'total']) AS stage,
           unnest([queued - committed, done - queued, done - committed]) / 1000 AS ms
    FROM captures
)
SELECT commit_date, stage, count(*) AS sample_count, count(*) FILTER (ms < 0) AS negative_count,
       list(ms ORDER BY ms)[CAST(ceil(0.50 * sample_count) AS BIGINT)] AS p50_ms,
       list(ms ORDER BY ms)[CAST(ceil(0.95 * sample_count) AS BIGINT)] AS p95_ms,
       list(ms ORDER BY ms)[CAST(ceil(0.99 * sample_count) AS BIGINT)] AS p99_ms,
       max(ms) AS max_ms
FROM durations GROUP BY commit_date, stage
