SELECT * FROM concept_synonym s
WHERE NOT EXISTS (SELECT 1 FROM concept c WHERE c.concept_id = s.concept_id)
