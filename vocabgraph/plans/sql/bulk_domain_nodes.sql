SELECT coalesce(CAST(domain_id AS VARCHAR), '') AS id, coalesce(CAST(domain_name AS VARCHAR), '') AS domain_name,
       coalesce(CAST(domain_concept_id AS VARCHAR), '') AS domain_concept_id, 'Domain' AS label
FROM concept_domain
