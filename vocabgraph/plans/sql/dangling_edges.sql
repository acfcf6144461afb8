WITH c AS (SELECT DISTINCT * FROM concept),
r AS (SELECT concept_id_1 AS s, concept_id_2 AS d,
             concept_id_1 NOT IN (SELECT concept_id FROM concept) AS s_missing,
             concept_id_2 NOT IN (SELECT concept_id FROM concept) AS d_missing
      FROM concept_relationship),
a AS (SELECT descendant_concept_id AS s, ancestor_concept_id AS d,
             descendant_concept_id NOT IN (SELECT concept_id FROM concept) AS s_missing,
             ancestor_concept_id NOT IN (SELECT concept_id FROM concept) AS d_missing
      FROM concept_ancestor)
SELECT 'IN_DOMAIN' AS edge_kind, CAST(concept_id AS VARCHAR) AS src, domain_id AS dst, 'missing_target' AS reason
FROM c WHERE domain_id NOT IN (SELECT domain_id FROM concept_domain)
UNION ALL
SELECT 'FROM_VOCABULARY', CAST(concept_id AS VARCHAR), vocabulary_id, 'missing_target'
FROM c WHERE vocabulary_id NOT IN (SELECT vocabulary_id FROM vocabulary)
UNION ALL
SELECT 'SEMANTIC', CAST(s AS VARCHAR), CAST(d AS VARCHAR), CASE WHEN s_missing AND d_missing THEN 'missing_both' WHEN s_missing THEN 'missing_source' ELSE 'missing_target' END FROM r WHERE s_missing OR d_missing
UNION ALL
SELECT 'HAS_ANCESTOR', CAST(s AS VARCHAR), CAST(d AS VARCHAR), CASE WHEN s_missing AND d_missing THEN 'missing_both' WHEN s_missing THEN 'missing_source' ELSE 'missing_target' END FROM a WHERE s_missing OR d_missing
