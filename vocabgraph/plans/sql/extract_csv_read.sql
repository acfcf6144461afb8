SELECT CAST(ancestor_concept_id AS VARCHAR) AS ancestor_concept_id,
       CAST(descendant_concept_id AS VARCHAR) AS descendant_concept_id,
       CAST(min_levels_of_separation AS VARCHAR) AS min_levels_of_separation,
       CAST(max_levels_of_separation AS VARCHAR) AS max_levels_of_separation
FROM concept_ancestor
