WITH codes AS (
  SELECT DISTINCT c.vocabulary_id AS vocabulary, c.concept_code AS code, r.concept_id_2 AS id
  FROM concept c JOIN concept_relationship r ON r.concept_id_1 = c.concept_id
  WHERE r.invalid_reason IS NULL AND r.concept_id_2 IN (SELECT concept_id FROM concept WHERE standard_concept = 'S')
    AND upper(trim(regexp_replace(relationship_id, '[^A-Za-z0-9]+', '_', 'g'), '_')) = 'MAPS_TO'
)
SELECT a.vocabulary AS source_vocabulary_id, a.code AS source_code, b.vocabulary AS target_vocabulary_id,
       b.code AS target_code, list_sort(list(DISTINCT a.id)) AS via_concept_ids
FROM codes a JOIN codes b ON b.id = a.id AND b.vocabulary <> a.vocabulary
GROUP BY a.vocabulary, a.code, b.vocabulary, b.code
