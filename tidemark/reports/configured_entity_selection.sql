-- Active configuration rows whose entity is a folder of the listed raw zone.
SELECT entity_name, target_schema, target_table, incremental_load, incremental_field
FROM entity_config
WHERE coalesce(is_active, false)
  AND entity_name IN (
      SELECT regexp_extract(path, '^([^/]+)/.', 1) FROM landing_files
      WHERE regexp_extract(path, '^([^/]+)/.', 1) NOT IN ('', 'schemas')
        AND NOT starts_with(regexp_extract(path, '^([^/]+)/.', 1), '_')
        AND NOT starts_with(regexp_extract(path, '^([^/]+)/.', 1), '.'))
