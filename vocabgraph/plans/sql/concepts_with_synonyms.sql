WITH c AS (SELECT DISTINCT * FROM concept),
s AS (SELECT concept_id, list_sort(list(concept_synonym_name)) AS synonyms FROM concept_synonym GROUP BY concept_id)
SELECT c.*, s.synonyms FROM c LEFT JOIN s ON c.concept_id = s.concept_id
