WITH c AS (SELECT DISTINCT * FROM concept)
SELECT 'domain_nodes' AS table_name, (SELECT count(*) FROM concept_domain) AS row_count
UNION ALL SELECT 'vocabulary_nodes', (SELECT count(*) FROM vocabulary)
UNION ALL SELECT 'concept_nodes', (SELECT count(*) FROM c)
UNION ALL SELECT 'in_domain_edges', (SELECT count(*) FROM c WHERE domain_id IN (SELECT domain_id FROM concept_domain))
UNION ALL SELECT 'from_vocabulary_edges', (SELECT count(*) FROM c WHERE vocabulary_id IN (SELECT vocabulary_id FROM vocabulary))
UNION ALL SELECT 'semantic_edges', (SELECT count(*) FROM concept_relationship
                                    WHERE concept_id_1 IN (SELECT concept_id FROM concept)
                                      AND concept_id_2 IN (SELECT concept_id FROM concept))
UNION ALL SELECT 'ancestor_edges', (SELECT count(*) FROM concept_ancestor
                                    WHERE descendant_concept_id IN (SELECT concept_id FROM concept)
                                      AND ancestor_concept_id IN (SELECT concept_id FROM concept))
