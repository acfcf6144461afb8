WITH v AS (SELECT relationship_id AS raw, count(*) AS row_count FROM concept_relationship GROUP BY relationship_id),
s AS (SELECT raw, upper(replace(trim(regexp_replace(coalesce(raw, ''), '[^A-Za-z0-9]+', ' ', 'g')), ' ', '_')) AS standardized, row_count FROM v)
SELECT raw, standardized, row_count, count(*) OVER (PARTITION BY standardized) > 1 AS collides FROM s
