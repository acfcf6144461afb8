WITH c AS (SELECT DISTINCT * FROM concept)
SELECT DISTINCT s.concept_id AS source_concept_id, s.vocabulary_id AS source_vocabulary_id, s.concept_code AS source_code,
       t.concept_id AS target_concept_id, t.concept_name AS target_name, t.vocabulary_id AS target_vocabulary_id
FROM concept_relationship r
JOIN c s ON r.concept_id_1 = s.concept_id AND s.standard_concept IS DISTINCT FROM 'S'
JOIN c t ON r.concept_id_2 = t.concept_id AND t.standard_concept = 'S'
WHERE upper(replace(trim(regexp_replace(coalesce(r.relationship_id, ''), '[^A-Za-z0-9]+', ' ', 'g')), ' ', '_')) = 'MAPS_TO'
