WITH dated AS (SELECT *, (planned_at AT TIME ZONE 'UTC')::DATE AS batch_date FROM sink_positions),
committed AS (SELECT * FROM dated WHERE committed_at IS NOT NULL),
batches AS (
    SELECT sink_name, batch_date,
           CASE WHEN count(committed_at) = count(*)
                THEN (epoch_us(max(committed_at)) - epoch_us(min(planned_at))) / 1e6 END AS seconds
    FROM dated GROUP BY sink_name, batch_date, batch_id
),
advances AS (
    SELECT today.sink_name, today.batch_date,
           greatest(max(today.next_offset) - coalesce(max(earlier.next_offset), min(today.next_offset)), 0) AS advance
    FROM committed today LEFT JOIN committed earlier
      ON earlier.sink_name = today.sink_name AND earlier.msg_partition = today.msg_partition
     AND earlier.batch_date < today.batch_date
    GROUP BY today.sink_name, today.batch_date, today.msg_partition
)
SELECT sink_name, batch_date, count(*) AS batch_count, count(*) - count(seconds) AS unfinished_count,
       avg(seconds) AS avg_batch_seconds, max(seconds) AS max_batch_seconds,
       (SELECT coalesce(sum(advance), 0) FROM advances a
        WHERE a.sink_name = b.sink_name AND a.batch_date = b.batch_date)::BIGINT AS offsets_advanced
FROM batches b
GROUP BY sink_name, batch_date
