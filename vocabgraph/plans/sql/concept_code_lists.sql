WITH ids AS (SELECT DISTINCT concept_id AS id FROM concept),
below AS (
  SELECT DISTINCT ancestor_concept_id AS top, descendant_concept_id AS id FROM concept_ancestor
  WHERE ancestor_concept_id IN (SELECT id FROM ids) AND descendant_concept_id IN (SELECT id FROM ids)
),
members AS (
  SELECT top, id FROM below
  UNION
  SELECT b.top, r.concept_id_1
  FROM below b JOIN concept_relationship r ON r.concept_id_2 = b.id
  WHERE r.invalid_reason IS NULL AND r.concept_id_1 IN (SELECT id FROM ids)
    AND upper(trim(regexp_replace(relationship_id, '[^A-Za-z0-9]+', '_', 'g'), '_')) = 'MAPS_TO'
)
SELECT m.top AS concept_id, c.vocabulary_id, c.concept_code, list_sort(list(DISTINCT c.concept_id)) AS member_ids
FROM members m JOIN concept c ON c.concept_id = m.id
GROUP BY ALL
