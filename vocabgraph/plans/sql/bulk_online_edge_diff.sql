WITH c AS (SELECT DISTINCT * FROM concept),
k AS (
  SELECT 'IN_DOMAIN' AS edge_kind, count(*) AS bulk_rows,
         count(*) FILTER (WHERE domain_id IN (SELECT domain_id FROM concept_domain)) AS online_rows FROM c
  UNION ALL
  SELECT 'FROM_VOCABULARY', count(*), count(*) FILTER (WHERE vocabulary_id IN (SELECT vocabulary_id FROM vocabulary)) FROM c
  UNION ALL
  SELECT 'SEMANTIC', count(*), count(*) FILTER (WHERE concept_id_1 IN (SELECT concept_id FROM concept)
                                                AND concept_id_2 IN (SELECT concept_id FROM concept))
  FROM concept_relationship
  UNION ALL
  SELECT 'HAS_ANCESTOR', count(*), count(*) FILTER (WHERE descendant_concept_id IN (SELECT concept_id FROM concept)
                                                    AND ancestor_concept_id IN (SELECT concept_id FROM concept))
  FROM concept_ancestor
)
SELECT edge_kind, bulk_rows, online_rows, bulk_rows - online_rows AS dropped FROM k
