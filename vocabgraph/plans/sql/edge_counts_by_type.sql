WITH e AS (SELECT c.concept_id AS src, 'Domain' AS dst_kind, c.domain_id AS dst_key, 'IN_DOMAIN' AS rel_type,
       NULL::DATE AS valid_start, NULL::DATE AS valid_end, NULL::VARCHAR AS invalid_reason,
       NULL::INTEGER AS min_levels, NULL::INTEGER AS max_levels
FROM (SELECT DISTINCT * FROM concept) c WHERE c.domain_id IN (SELECT domain_id FROM concept_domain)
UNION ALL
SELECT c.concept_id, 'Vocabulary', c.vocabulary_id, 'FROM_VOCABULARY', NULL, NULL, NULL, NULL, NULL
FROM (SELECT DISTINCT * FROM concept) c WHERE c.vocabulary_id IN (SELECT vocabulary_id FROM vocabulary)
UNION ALL
SELECT concept_id_1, 'Concept', CAST(concept_id_2 AS VARCHAR), upper(replace(trim(regexp_replace(coalesce(relationship_id, ''), '[^A-Za-z0-9]+', ' ', 'g')), ' ', '_')),
       valid_start_date, valid_end_date, invalid_reason, NULL, NULL
FROM concept_relationship
WHERE concept_id_1 IN (SELECT concept_id FROM concept) AND concept_id_2 IN (SELECT concept_id FROM concept)
UNION ALL
SELECT descendant_concept_id, 'Concept', CAST(ancestor_concept_id AS VARCHAR), 'HAS_ANCESTOR', NULL, NULL, NULL,
       min_levels_of_separation, max_levels_of_separation
FROM concept_ancestor
WHERE descendant_concept_id IN (SELECT concept_id FROM concept) AND ancestor_concept_id IN (SELECT concept_id FROM concept))
SELECT rel_type, count(*) AS "count" FROM e GROUP BY rel_type
