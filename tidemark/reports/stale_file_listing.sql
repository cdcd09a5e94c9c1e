-- Slot-folder data files whose modification time is more than one day before the slot in their path.
WITH slots AS (
    SELECT path, modification_time, regexp_extract(path, '^([^/]+)/', 1) AS entity,
           make_timestamptz(CAST(regexp_extract(path, '^[^/]+/(\d{4})/', 1) AS INT),
                            CAST(regexp_extract(path, '^[^/]+/\d{4}/(\d{2})/', 1) AS INT),
                            CAST(regexp_extract(path, '^[^/]+/\d{4}/\d{2}/(\d{2})/', 1) AS INT),
                            CAST(regexp_extract(path, '^[^/]+/\d{4}/\d{2}/\d{2}/(\d{2})\d{2}/', 1) AS INT),
                            CAST(regexp_extract(path, '^[^/]+/\d{4}/\d{2}/\d{2}/\d{2}(\d{2})/', 1) AS INT),
                            0, 'UTC') AS slot_time
    FROM landing_files
    WHERE regexp_full_match(path, '[^/]+/\d{4}/\d{2}/\d{2}/\d{4}/[^/]+\.parquet')
)
SELECT path, entity, slot_time, modification_time
FROM slots
WHERE modification_time < slot_time - INTERVAL 1 DAY
