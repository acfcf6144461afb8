WITH rev AS (SELECT DISTINCT relationship_id, reverse_relationship_id FROM relationship)
SELECT r.concept_id_1, r.concept_id_2, r.relationship_id, rev.reverse_relationship_id
FROM concept_relationship r JOIN rev ON r.relationship_id = rev.relationship_id
WHERE NOT EXISTS (
  SELECT 1 FROM concept_relationship b
  WHERE b.concept_id_1 = r.concept_id_2 AND b.concept_id_2 = r.concept_id_1
    AND b.relationship_id = rev.reverse_relationship_id)
