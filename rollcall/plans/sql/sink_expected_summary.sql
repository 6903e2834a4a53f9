SELECT sink_name, location_country AS country, count(*) AS user_count, avg(dob_age) AS avg_age
FROM parsed_messages
JOIN (
    SELECT sink_name, msg_partition, max(next_offset) AS committed_offset
    FROM sink_positions WHERE committed_at IS NOT NULL GROUP BY ALL
) USING (msg_partition)
WHERE msg_offset < committed_offset
GROUP BY ALL
