SELECT concept_id_1 AS src, concept_id_2 AS dst, upper(replace(trim(regexp_replace(coalesce(relationship_id, ''), '[^A-Za-z0-9]+', ' ', 'g')), ' ', '_')) AS rel_type,
       valid_start_date AS valid_start, valid_end_date AS valid_end, invalid_reason
FROM concept_relationship
WHERE concept_id_1 IN (SELECT concept_id FROM concept) AND concept_id_2 IN (SELECT concept_id FROM concept)
