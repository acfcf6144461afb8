SELECT concept_id, concept_name AS name, domain_id, vocabulary_id, concept_code,
       list_sort(list_distinct(list_filter(['Concept', nullif(array_to_string(list_transform(string_split_regex(coalesce(domain_id, ''), '[^A-Za-z0-9]+'), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ''), ''), CASE WHEN standard_concept = 'S' THEN 'Standard' END], lambda x: x IS NOT NULL))) AS labels
FROM (SELECT DISTINCT * FROM concept)
WHERE concept_code = '00138875'
