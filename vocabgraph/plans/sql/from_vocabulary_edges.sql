SELECT c.concept_id AS src, c.vocabulary_id AS dst, 'FROM_VOCABULARY' AS rel_type
FROM (SELECT DISTINCT * FROM concept) c
WHERE c.vocabulary_id IN (SELECT vocabulary_id FROM vocabulary)
