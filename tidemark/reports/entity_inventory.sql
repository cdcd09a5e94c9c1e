-- Entity = first path segment of a path with at least one more segment; not 'schemas', not starting with '_' or '.'.
SELECT entity, count(*) AS files, count(*) FILTER (WHERE path LIKE '%.parquet') AS data_files,
       sum(length)::BIGINT AS bytes, max(modification_time) AS latest_file_time
FROM (SELECT regexp_extract(path, '^([^/]+)/.', 1) AS entity, * FROM landing_files) t
WHERE entity <> '' AND entity <> 'schemas' AND NOT starts_with(entity, '_') AND NOT starts_with(entity, '.')
GROUP BY entity
