WITH ids AS (SELECT DISTINCT concept_id FROM concept),
cn AS (SELECT concept_id, min(concept_name) AS name FROM concept GROUP BY concept_id),
he AS (SELECT a.ancestor_concept_id AS concept_id, cn.name, a.descendant_concept_id AS other
       FROM concept_ancestor a JOIN cn ON a.descendant_concept_id = cn.concept_id),
hr AS (SELECT *, row_number() OVER (PARTITION BY concept_id ORDER BY name NULLS FIRST, other NULLS FIRST) AS rn FROM he),
hs AS (SELECT concept_id, count(*) AS "count", list(name ORDER BY rn) FILTER (WHERE rn <= 5) AS sample_ancestors
       FROM hr GROUP BY concept_id),
h AS (SELECT ids.concept_id, coalesce(hs."count", 0) AS "count",
             coalesce(hs.sample_ancestors, []::VARCHAR[]) AS sample_ancestors
      FROM ids LEFT JOIN hs ON ids.concept_id = hs.concept_id)
SELECT * FROM h
