SELECT 'Concept' AS kind, CAST(concept_id AS VARCHAR) AS node_key, count(*) AS "count"
FROM (SELECT DISTINCT * FROM concept) WHERE concept_id IS NOT NULL GROUP BY concept_id HAVING count(*) > 1
UNION ALL
SELECT 'Domain', domain_id, count(*) FROM concept_domain WHERE domain_id IS NOT NULL GROUP BY domain_id HAVING count(*) > 1
UNION ALL
SELECT 'Vocabulary', vocabulary_id, count(*) FROM vocabulary WHERE vocabulary_id IS NOT NULL GROUP BY vocabulary_id HAVING count(*) > 1
