SELECT * FROM (
  SELECT *,
         CASE WHEN min_levels_of_separation > max_levels_of_separation THEN 'min_above_max'
              WHEN ancestor_concept_id = descendant_concept_id
                   AND (min_levels_of_separation <> 0 OR max_levels_of_separation <> 0) THEN 'self_row_with_levels'
              WHEN ancestor_concept_id <> descendant_concept_id AND min_levels_of_separation = 0
                   THEN 'zero_level_between_distinct'
         END AS anomaly
  FROM concept_ancestor
) WHERE anomaly IS NOT NULL
