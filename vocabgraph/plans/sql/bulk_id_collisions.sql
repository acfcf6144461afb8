WITH ids AS (
  SELECT domain_id AS id, 'nodes_domain.csv' AS file FROM concept_domain
  UNION ALL SELECT vocabulary_id, 'nodes_vocabulary.csv' FROM vocabulary
  UNION ALL SELECT CAST(concept_id AS VARCHAR), 'nodes_concept.csv' FROM (SELECT DISTINCT * FROM concept)
)
SELECT id, list_sort(list(DISTINCT file)) AS files, count(*) AS nodes
FROM ids WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT file) >= 2
