WITH c AS (SELECT DISTINCT * FROM concept),
cn AS (SELECT concept_id, min(concept_name) AS name FROM concept GROUP BY concept_id),
dn AS (SELECT domain_id, min(domain_name) AS name FROM concept_domain GROUP BY domain_id),
vn AS (SELECT vocabulary_id, min(vocabulary_name) AS name FROM vocabulary GROUP BY vocabulary_id),
e AS (
  SELECT c.concept_id AS src, 'IN_DOMAIN' AS rel_type, dn.name AS target_name, NULL::BIGINT AS target_num, c.domain_id AS target_key
  FROM c JOIN dn ON c.domain_id = dn.domain_id
  UNION ALL
  SELECT c.concept_id, 'FROM_VOCABULARY', vn.name, NULL::BIGINT, c.vocabulary_id
  FROM c JOIN vn ON c.vocabulary_id = vn.vocabulary_id
  UNION ALL
  SELECT r.concept_id_1, upper(replace(trim(regexp_replace(coalesce(r.relationship_id, ''), '[^A-Za-z0-9]+', ' ', 'g')), ' ', '_')), cn.name, r.concept_id_2, NULL::VARCHAR
  FROM concept_relationship r JOIN cn ON r.concept_id_2 = cn.concept_id
  WHERE r.concept_id_1 IN (SELECT concept_id FROM concept)
  UNION ALL
  SELECT a.descendant_concept_id, 'HAS_ANCESTOR', cn.name, a.ancestor_concept_id, NULL::VARCHAR
  FROM concept_ancestor a JOIN cn ON a.ancestor_concept_id = cn.concept_id
  WHERE a.descendant_concept_id IN (SELECT concept_id FROM concept)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY src, rel_type
                               ORDER BY target_name NULLS FIRST, target_num NULLS FIRST, target_key NULLS FIRST) AS rn
  FROM e
),
ns AS (
  SELECT src AS concept_id, rel_type, count(*) AS "count",
         list(target_name ORDER BY rn) FILTER (WHERE rn <= 3) AS sample_neighbors
  FROM ranked GROUP BY src, rel_type
)
SELECT * FROM ns
