SELECT domain_id, domain_name AS name, domain_concept_id AS concept_id, ['Domain'] AS labels FROM concept_domain
