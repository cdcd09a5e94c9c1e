-- Each document's failed filters, then each of the 120 orders applied to them.
WITH RECURSIVE orders(filter_order) AS (
  SELECT '' UNION ALL
  SELECT filter_order || f FROM orders, (VALUES ('A'), ('B'), ('C'), ('D'), ('E')) AS filters(f)
  WHERE NOT contains(filter_order, f)
),
texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
failed AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
    CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
    || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
    || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END
    || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
    || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS fails
  FROM texts LEFT JOIN labels USING (doc_id)
),
counts AS (SELECT part, fails, good, toxic, count(*) AS n FROM failed GROUP BY ALL),
removals AS (
  SELECT part, filter_order, fails, good, toxic, n,
    -- place of the first failed filter in the order; 6 if none failed
    coalesce(list_min([instr(filter_order, f) for f in string_split(fails, '') if f <> '']), 6) AS gone
  FROM counts, orders WHERE length(filter_order) = 5
),
audit AS (
  SELECT part, filter_order, step::INT AS step, filter_order[step] AS name,
    coalesce(sum(n) FILTER (gone > step), 0)::BIGINT AS kept,
    coalesce(sum(n) FILTER (gone = step), 0)::BIGINT AS removed,
    coalesce(sum(n) FILTER (contains(fails, filter_order[step]) AND gone < step), 0)::BIGINT AS redundant,
    coalesce(sum(n) FILTER (fails = filter_order[step]), 0)::BIGINT AS unique_fails,
    coalesce(sum(n) FILTER (gone = step AND good), 0)::BIGINT AS good_lost,
    coalesce(sum(n) FILTER (gone = step AND toxic), 0)::BIGINT AS toxic_lost
  FROM removals, range(1, 6) AS steps(step) GROUP BY part, filter_order, step
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  sum(removed) OVER (PARTITION BY part, name)::BIGINT AS shapley
FROM audit
