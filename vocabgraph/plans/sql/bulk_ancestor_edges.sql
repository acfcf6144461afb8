SELECT coalesce(CAST(descendant_concept_id AS VARCHAR), '') AS start_id, coalesce(CAST(ancestor_concept_id AS VARCHAR), '') AS end_id,
       coalesce(CAST(min_levels_of_separation AS VARCHAR), '') AS min_levels, coalesce(CAST(max_levels_of_separation AS VARCHAR), '') AS max_levels,
       'HAS_ANCESTOR' AS edge_type
FROM concept_ancestor
