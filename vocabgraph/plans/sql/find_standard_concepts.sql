SELECT concept_id, concept_name AS name, domain_id, vocabulary_id
FROM (SELECT DISTINCT * FROM concept) WHERE standard_concept = 'S'
