WITH c AS (SELECT DISTINCT * FROM concept),
s AS (SELECT concept_id, list_sort(list(concept_synonym_name)) AS synonyms FROM concept_synonym GROUP BY concept_id)
SELECT coalesce(CAST(c.concept_id AS VARCHAR), '') AS id, coalesce(CAST(c.concept_name AS VARCHAR), '') AS name, coalesce(CAST(c.concept_code AS VARCHAR), '') AS concept_code,
       coalesce(CAST(c.standard_concept AS VARCHAR), '') AS standard_concept, coalesce(CAST(c.invalid_reason AS VARCHAR), '') AS invalid_reason,
       coalesce(CAST(strftime(c.valid_start_date, '%Y-%m-%d') AS VARCHAR), '') AS valid_start_date, coalesce(CAST(strftime(c.valid_end_date, '%Y-%m-%d') AS VARCHAR), '') AS valid_end_date,
       coalesce(array_to_string(s.synonyms, '|'), '') AS synonyms,
       'Concept;' || array_to_string(list_transform(string_split_regex(coalesce(c.domain_id, ''), '[^A-Za-z0-9]+'), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), '') || CASE WHEN c.standard_concept = 'S' THEN ';Standard' ELSE '' END AS label
FROM c LEFT JOIN s ON c.concept_id = s.concept_id
