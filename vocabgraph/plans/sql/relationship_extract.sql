SELECT concept_id_1, concept_id_2, relationship_id,
       strftime(valid_start_date, '%Y-%m-%d') AS valid_start_date, strftime(valid_end_date, '%Y-%m-%d') AS valid_end_date, invalid_reason
FROM concept_relationship
