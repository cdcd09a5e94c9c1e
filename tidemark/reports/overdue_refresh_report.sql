WITH spans AS (
  SELECT *, least(lead(changed_at) OVER (PARTITION BY entity_name ORDER BY changed_at, change_id), TIMESTAMPTZ '2024-07-01 00:00:00+00') AS ends
  FROM config_changes WHERE changed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
),
due AS (
  SELECT entity_name, ends, greatest(changed_at, CASE
    WHEN last_processed_timestamp IS NULL THEN changed_at
    ELSE last_processed_timestamp + CASE lower(trim(refresh_frequency))
      WHEN 'hourly' THEN INTERVAL 1 HOUR WHEN 'daily' THEN INTERVAL 1 DAY
      WHEN 'weekly' THEN INTERVAL 7 DAY WHEN 'monthly' THEN INTERVAL 1 MONTH END
    END) AS begins,
    last_processed_timestamp IS NULL OR lower(trim(refresh_frequency)) IN ('hourly', 'daily', 'weekly', 'monthly') AS ever
  FROM spans WHERE is_active AND NOT is_deleted
),
waiting AS (SELECT * FROM due WHERE ever AND begins < ends),
marked AS (
  SELECT *, begins IS DISTINCT FROM lag(ends) OVER (PARTITION BY entity_name ORDER BY begins) AS fresh FROM waiting
),
numbered AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY entity_name ORDER BY begins) AS n FROM marked),
waits AS (SELECT entity_name, min(begins) AS begins, max(ends) AS ends FROM numbered GROUP BY entity_name, n)
SELECT entity_name, count(*) AS waits,
  (sum(epoch_us(ends) - epoch_us(begins)) // 1000000)::BIGINT AS waiting_seconds,
  max(epoch_us(ends) - epoch_us(begins)) // 1000000 AS longest_seconds,
  max(begins) FILTER (ends = TIMESTAMPTZ '2024-07-01 00:00:00+00') AS waiting_since
FROM waits GROUP BY entity_name
