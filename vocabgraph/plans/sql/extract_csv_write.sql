WITH c AS (SELECT DISTINCT * FROM concept),
s AS (SELECT concept_id, list_sort(list(concept_synonym_name)) AS synonyms FROM concept_synonym GROUP BY concept_id)
SELECT CAST(c.concept_id AS VARCHAR) AS concept_id, c.concept_name, c.domain_id, c.vocabulary_id, c.concept_class_id,
       c.standard_concept, c.concept_code, strftime(c.valid_start_date, '%Y-%m-%d') AS valid_start_date,
       strftime(c.valid_end_date, '%Y-%m-%d') AS valid_end_date, c.invalid_reason, array_to_string(s.synonyms, '|') AS synonyms
FROM c LEFT JOIN s ON c.concept_id = s.concept_id
