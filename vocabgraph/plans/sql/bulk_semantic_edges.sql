SELECT coalesce(CAST(concept_id_1 AS VARCHAR), '') AS start_id, coalesce(CAST(concept_id_2 AS VARCHAR), '') AS end_id,
       coalesce(CAST(strftime(valid_start_date, '%Y-%m-%d') AS VARCHAR), '') AS valid_start_date, coalesce(CAST(strftime(valid_end_date, '%Y-%m-%d') AS VARCHAR), '') AS valid_end_date,
       coalesce(CAST(invalid_reason AS VARCHAR), '') AS invalid_reason, upper(replace(trim(regexp_replace(coalesce(relationship_id, ''), '[^A-Za-z0-9]+', ' ', 'g')), ' ', '_')) AS edge_type
FROM concept_relationship
