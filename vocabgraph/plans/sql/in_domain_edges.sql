SELECT c.concept_id AS src, c.domain_id AS dst, 'IN_DOMAIN' AS rel_type
FROM (SELECT DISTINCT * FROM concept) c
WHERE c.domain_id IN (SELECT domain_id FROM concept_domain)
