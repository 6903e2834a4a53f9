SELECT location_country AS country, count(*) AS user_count, avg(dob_age) AS avg_age
FROM parsed_messages
LEFT JOIN (
    SELECT msg_partition, max(next_offset) AS start_offset FROM sink_positions
    WHERE sink_name = 'summary_table' AND committed_at IS NOT NULL GROUP BY ALL
) USING (msg_partition)
WHERE start_offset IS NULL OR msg_offset >= start_offset
GROUP BY ALL
