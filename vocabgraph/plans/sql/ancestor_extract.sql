SELECT descendant_concept_id, ancestor_concept_id, min_levels_of_separation, max_levels_of_separation
FROM concept_ancestor
