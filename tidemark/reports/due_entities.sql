-- Active entities due at 2024-06-01 00:00 UTC: never processed, or last run plus one period at or before it.
WITH c AS (
    SELECT entity_name, refresh_frequency, last_processed_timestamp,
           CASE lower(trim(refresh_frequency))
               WHEN 'hourly' THEN last_processed_timestamp + INTERVAL 1 HOUR
               WHEN 'daily' THEN last_processed_timestamp + INTERVAL 1 DAY
               WHEN 'weekly' THEN last_processed_timestamp + INTERVAL 7 DAY
               WHEN 'monthly' THEN timezone('UTC', timezone('UTC', last_processed_timestamp) + INTERVAL 1 MONTH)
           END AS next_due
    FROM entity_config
    WHERE coalesce(is_active, false)
)
SELECT entity_name, refresh_frequency, last_processed_timestamp, next_due
FROM c
WHERE last_processed_timestamp IS NULL OR next_due <= TIMESTAMPTZ '2024-06-01 00:00:00+00'
