WITH s AS (SELECT concept_id, list_sort(list(concept_synonym_name)) AS synonyms FROM concept_synonym GROUP BY concept_id),
n AS (SELECT c.concept_id, coalesce(s.synonyms, []::VARCHAR[]) AS synonyms
      FROM (SELECT DISTINCT * FROM concept) c LEFT JOIN s ON c.concept_id = s.concept_id),
x AS (SELECT concept_id, synonyms,
             CASE WHEN len(synonyms) = 0 THEN []::VARCHAR[] ELSE string_split(array_to_string(synonyms, '|'), '|') END AS csv_synonyms
      FROM n)
SELECT * FROM x WHERE synonyms <> csv_synonyms
