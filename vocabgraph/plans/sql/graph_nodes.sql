SELECT 'Domain' AS kind, domain_id AS node_key, domain_name AS name, ['Domain'] AS labels FROM concept_domain
UNION ALL
SELECT 'Vocabulary', vocabulary_id, vocabulary_name, ['Vocabulary'] FROM vocabulary
UNION ALL
SELECT 'Concept', CAST(concept_id AS VARCHAR), concept_name, list_sort(list_distinct(list_filter(['Concept', nullif(array_to_string(list_transform(string_split_regex(coalesce(domain_id, ''), '[^A-Za-z0-9]+'), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ''), ''), CASE WHEN standard_concept = 'S' THEN 'Standard' END], lambda x: x IS NOT NULL)))
FROM (SELECT DISTINCT * FROM concept)
