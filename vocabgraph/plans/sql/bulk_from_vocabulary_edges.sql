SELECT coalesce(CAST(concept_id AS VARCHAR), '') AS start_id, coalesce(CAST(vocabulary_id AS VARCHAR), '') AS end_id, 'FROM_VOCABULARY' AS edge_type
FROM (SELECT DISTINCT * FROM concept)
