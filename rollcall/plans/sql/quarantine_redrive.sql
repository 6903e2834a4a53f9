WITH judged AS (
    SELECT msg_key, msg_value, msg_timestamp, msg_partition, msg_offset,
           CASE WHEN trim(location_country, ' ') != '' THEN location_country END AS country,
           CASE WHEN dob_age BETWEEN 0 AND 120 THEN dob_age END AS age,
           country IS NOT NULL AND age IS NOT NULL AS accepted
    FROM parsed_messages
), offered AS (
    SELECT *, last_value(CASE WHEN accepted OR msg_value IS NULL
                              THEN struct_pack(msg_partition, msg_offset, country, age) END IGNORE NULLS)
              OVER (PARTITION BY msg_key ORDER BY msg_timestamp, msg_partition, msg_offset) AS offer
    FROM judged
), decided AS (
    SELECT *, CASE WHEN country IS NULL AND age IS NULL THEN 'beyond_repair'
                   WHEN octet_length(msg_key) > 0 AND offer.age IS NOT NULL THEN 'released'
                   ELSE 'no_donor' END AS outcome
    FROM offered WHERE NOT accepted
)
SELECT msg_partition, msg_offset, outcome,
       CASE WHEN outcome = 'released' THEN coalesce(country, offer.country) END AS country,
       CASE WHEN outcome = 'released' THEN coalesce(age, offer.age) END AS age,
       CASE WHEN outcome = 'released' THEN offer.msg_partition END AS donor_partition,
       CASE WHEN outcome = 'released' THEN offer.msg_offset END AS donor_offset
FROM decided
