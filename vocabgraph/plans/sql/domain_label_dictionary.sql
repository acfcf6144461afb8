WITH v AS (SELECT domain_id AS raw, count(*) AS row_count FROM concept GROUP BY domain_id),
s AS (SELECT raw, array_to_string(list_transform(string_split_regex(coalesce(raw, ''), '[^A-Za-z0-9]+'), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), '') AS standardized, row_count FROM v)
SELECT raw, standardized, row_count, count(*) OVER (PARTITION BY standardized) > 1 AS collides FROM s
