WITH targets AS (SELECT DISTINCT concept_id AS id FROM concept WHERE standard_concept = 'S' AND invalid_reason IS NULL),
mapped AS (
  SELECT concept_id_1 AS id FROM concept_relationship
  WHERE invalid_reason IS NULL AND concept_id_2 IN (SELECT id FROM targets)
    AND upper(trim(regexp_replace(relationship_id, '[^A-Za-z0-9]+', '_', 'g'), '_')) = 'MAPS_TO'
),
sources AS (
  SELECT concept_id AS id FROM concept
  EXCEPT SELECT concept_id FROM concept WHERE standard_concept = 'S'
  EXCEPT SELECT id FROM mapped
),
texts AS (
  SELECT concept_id AS id, concept_name AS text FROM concept
  UNION SELECT concept_id, concept_synonym_name FROM concept_synonym
),
named AS (
  SELECT DISTINCT id, list_sort(list_distinct(list_filter(
    regexp_split_to_array(lower(nfc_normalize(text)), '[^\p{L}\p{M}\p{N}]+'), lambda w: w <> ''))) AS words
  FROM texts
),
asked AS (SELECT DISTINCT words FROM named WHERE len(words) > 0 AND id IN (SELECT id FROM sources)),
offered AS (SELECT DISTINCT words FROM named WHERE len(words) > 0 AND id IN (SELECT id FROM targets)),
scored AS (
  SELECT a.words AS a, o.words AS b, len(list_intersect(a.words, o.words)) AS shared,
         shared::DOUBLE / (len(a.words) + len(o.words) - shared) AS score
  FROM asked a JOIN offered o ON list_has_any(a.words, o.words)
),
best AS (
  SELECT s.id AS source_concept_id, t.id AS target_concept_id, max(score) AS score
  FROM scored JOIN named s ON s.words = scored.a JOIN named t ON t.words = scored.b
  WHERE score >= 0.7 AND s.id IN (SELECT id FROM sources) AND t.id IN (SELECT id FROM targets)
  GROUP BY ALL
)
SELECT source_concept_id,
       row_number() OVER (PARTITION BY source_concept_id ORDER BY score DESC, target_concept_id)::INT AS rank,
       target_concept_id, score
FROM best QUALIFY rank <= 3
