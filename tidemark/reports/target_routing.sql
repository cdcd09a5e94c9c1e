-- '<silver>/<schema>/<table>' per configured entity, and whether another entity has the same path.
SELECT entity_name, target_path,
       target_path IS NOT NULL AND count(*) OVER (PARTITION BY target_path) > 1 AS target_shared
FROM (SELECT entity_name, '<silver>/' || target_schema || '/' || target_table AS target_path FROM entity_config) t
