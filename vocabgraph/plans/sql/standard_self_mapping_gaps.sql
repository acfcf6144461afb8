WITH self_maps AS (
  SELECT DISTINCT concept_id_1 AS concept_id
  FROM concept_relationship
  WHERE concept_id_1 = concept_id_2
    AND upper(replace(trim(regexp_replace(coalesce(relationship_id, ''), '[^A-Za-z0-9]+', ' ', 'g')), ' ', '_')) = 'MAPS_TO'
)
SELECT c.concept_id, c.concept_name AS name, c.vocabulary_id, c.concept_code
FROM (SELECT DISTINCT * FROM concept) c
WHERE c.standard_concept = 'S' AND c.invalid_reason IS NULL
  AND c.concept_id NOT IN (SELECT concept_id FROM self_maps)
