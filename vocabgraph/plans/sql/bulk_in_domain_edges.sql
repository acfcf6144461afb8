SELECT coalesce(CAST(concept_id AS VARCHAR), '') AS start_id, coalesce(CAST(domain_id AS VARCHAR), '') AS end_id, 'IN_DOMAIN' AS edge_type
FROM (SELECT DISTINCT * FROM concept)
