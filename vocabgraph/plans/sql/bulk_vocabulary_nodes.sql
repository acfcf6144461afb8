SELECT coalesce(CAST(vocabulary_id AS VARCHAR), '') AS id, coalesce(CAST(vocabulary_name AS VARCHAR), '') AS vocabulary_name,
       coalesce(CAST(vocabulary_reference AS VARCHAR), '') AS vocabulary_reference, coalesce(CAST(vocabulary_version AS VARCHAR), '') AS vocabulary_version,
       coalesce(CAST(vocabulary_concept_id AS VARCHAR), '') AS vocabulary_concept_id, 'Vocabulary' AS label
FROM vocabulary
