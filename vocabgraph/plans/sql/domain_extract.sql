SELECT * FROM concept_domain
