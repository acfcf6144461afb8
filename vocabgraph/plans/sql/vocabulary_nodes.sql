SELECT vocabulary_id, vocabulary_name AS name, vocabulary_concept_id AS concept_id,
       vocabulary_reference, vocabulary_version, ['Vocabulary'] AS labels
FROM vocabulary
