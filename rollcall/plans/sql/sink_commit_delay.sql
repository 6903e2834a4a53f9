SELECT sink_name, (msg_timestamp AT TIME ZONE 'UTC')::DATE AS message_date, count(*) AS message_count,
       avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM (
    SELECT sink_name, msg_timestamp, (min(epoch_us(committed_at)) - epoch_us(msg_timestamp)) / 1e6 AS delay
    FROM user_messages JOIN sink_positions USING (msg_partition)
    WHERE committed_at IS NOT NULL AND next_offset > msg_offset
    GROUP BY sink_name, msg_partition, msg_offset, msg_timestamp
)
GROUP BY ALL
