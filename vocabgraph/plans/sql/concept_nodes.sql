WITH c AS (SELECT DISTINCT * FROM concept),
s AS (SELECT concept_id, list_sort(list(concept_synonym_name)) AS synonyms FROM concept_synonym GROUP BY concept_id)
SELECT c.concept_id, c.concept_name AS name, c.domain_id, c.vocabulary_id, c.concept_class_id, c.standard_concept,
       c.concept_code, c.valid_start_date, c.valid_end_date, c.invalid_reason,
       coalesce(s.synonyms, []::VARCHAR[]) AS synonyms,
       list_sort(list_distinct(list_filter(['Concept', nullif(array_to_string(list_transform(string_split_regex(coalesce(c.domain_id, ''), '[^A-Za-z0-9]+'), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ''), ''), CASE WHEN c.standard_concept = 'S' THEN 'Standard' END], lambda x: x IS NOT NULL))) AS labels
FROM c LEFT JOIN s ON c.concept_id = s.concept_id
