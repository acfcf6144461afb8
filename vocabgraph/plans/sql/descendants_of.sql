WITH cn AS (SELECT concept_id, min(concept_name) AS name FROM concept GROUP BY concept_id)
SELECT a.ancestor_concept_id AS concept_id, a.descendant_concept_id, cn.name AS descendant_name,
       a.min_levels_of_separation AS min_levels, a.max_levels_of_separation AS max_levels
FROM concept_ancestor a JOIN cn ON a.descendant_concept_id = cn.concept_id
WHERE a.ancestor_concept_id IN (SELECT concept_id FROM concept WHERE concept_name = 'Pharmaceutical substance')
