-- File arrival volume per entity folder and UTC date of the file's modification time.
SELECT entity, CAST(timezone('UTC', modification_time) AS DATE) AS day, count(*) AS files,
       count(*) FILTER (WHERE path LIKE '%.parquet') AS data_files, sum(length)::BIGINT AS bytes
FROM (SELECT regexp_extract(path, '^([^/]+)/.', 1) AS entity, * FROM landing_files) t
WHERE entity <> '' AND entity <> 'schemas' AND NOT starts_with(entity, '_') AND NOT starts_with(entity, '.')
GROUP BY entity, day
