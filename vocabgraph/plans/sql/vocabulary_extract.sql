SELECT 'concepts_optimized.csv' AS file_name, 'concept_id,concept_name,domain_id,vocabulary_id,concept_class_id,standard_concept,concept_code,valid_start_date,valid_end_date,invalid_reason,synonyms' AS header, (SELECT count(*) FROM (SELECT DISTINCT * FROM concept)) AS records
UNION ALL
SELECT 'domain.csv', 'domain_id,domain_name,domain_concept_id', (SELECT count(*) FROM concept_domain)
UNION ALL
SELECT 'vocabulary.csv', 'vocabulary_id,vocabulary_name,vocabulary_reference,vocabulary_version,vocabulary_concept_id', (SELECT count(*) FROM vocabulary)
UNION ALL
SELECT 'concept_relationship.csv', 'concept_id_1,concept_id_2,relationship_id,valid_start_date,valid_end_date,invalid_reason', (SELECT count(*) FROM concept_relationship)
UNION ALL
SELECT 'concept_ancestor.csv', 'descendant_concept_id,ancestor_concept_id,min_levels_of_separation,max_levels_of_separation', (SELECT count(*) FROM concept_ancestor)
