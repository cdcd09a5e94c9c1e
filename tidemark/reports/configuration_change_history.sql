WITH states AS (
  SELECT change_id, entity_name, changed_at, changed_by,
    unnest(['target_schema', 'target_table', 'refresh_frequency', 'is_active', 'incremental_load', 'incremental_field']) AS setting,
    unnest([target_schema, target_table, refresh_frequency, is_active::VARCHAR, incremental_load::VARCHAR, incremental_field]) AS value,
    is_deleted
  FROM config_changes
),
pairs AS (
  SELECT *, CASE WHEN NOT is_deleted THEN value END AS new_value,
    lag(CASE WHEN NOT is_deleted THEN value END) OVER (PARTITION BY entity_name, setting ORDER BY changed_at, change_id) AS old_value
  FROM states
)
SELECT change_id, setting, entity_name, changed_at, changed_by, old_value, new_value
FROM pairs WHERE old_value IS DISTINCT FROM new_value
