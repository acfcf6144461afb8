SELECT 'nodes_domain.csv' AS file_name, ':ID,domain_name,domain_concept_id,:LABEL' AS header, (SELECT count(*) FROM concept_domain) AS records
UNION ALL
SELECT 'nodes_vocabulary.csv', ':ID,vocabulary_name,vocabulary_reference,vocabulary_version,vocabulary_concept_id,:LABEL', (SELECT count(*) FROM vocabulary)
UNION ALL
SELECT 'nodes_concept.csv', ':ID,name:string,concept_code:string,standard_concept:string,invalid_reason:string,valid_start_date:date,valid_end_date:date,synonyms:string[],:LABEL', (SELECT count(*) FROM (SELECT DISTINCT * FROM concept))
UNION ALL
SELECT 'rels_in_domain.csv', ':START_ID,:END_ID,:TYPE', (SELECT count(*) FROM (SELECT DISTINCT * FROM concept))
UNION ALL
SELECT 'rels_from_vocabulary.csv', ':START_ID,:END_ID,:TYPE', (SELECT count(*) FROM (SELECT DISTINCT * FROM concept))
UNION ALL
SELECT 'rels_semantic.csv', ':START_ID,:END_ID,valid_start_date:date,valid_end_date:date,invalid_reason:string,:TYPE', (SELECT count(*) FROM concept_relationship)
UNION ALL
SELECT 'rels_ancestor.csv', ':START_ID,:END_ID,min_levels:int,max_levels:int,:TYPE', (SELECT count(*) FROM concept_ancestor)
