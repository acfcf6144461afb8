SELECT relationship_id, count(*) AS row_count
FROM concept_relationship r
WHERE NOT EXISTS (SELECT 1 FROM relationship x WHERE x.relationship_id = r.relationship_id)
GROUP BY relationship_id
