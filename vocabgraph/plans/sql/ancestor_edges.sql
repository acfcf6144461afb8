SELECT descendant_concept_id AS src, ancestor_concept_id AS dst, 'HAS_ANCESTOR' AS rel_type,
       min_levels_of_separation AS min_levels, max_levels_of_separation AS max_levels
FROM concept_ancestor
WHERE descendant_concept_id IN (SELECT concept_id FROM concept) AND ancestor_concept_id IN (SELECT concept_id FROM concept)
