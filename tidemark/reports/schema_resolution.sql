-- A schema file declares when it parses to a struct with fields, infers when the struct is empty, else fails.
SELECT entity,
       CASE WHEN NOT json_valid(content) OR json_extract_string(content, '$.type') IS DISTINCT FROM 'struct' THEN 'failed'
            WHEN json_array_length(content, '$.fields') = 0 THEN 'inferred'
            ELSE 'declared' END AS schema_source,
       CASE WHEN json_valid(content) AND json_extract_string(content, '$.type') = 'struct'
            THEN CAST(json_array_length(content, '$.fields') AS INTEGER) ELSE 0 END AS declared_columns
FROM schema_files
