SELECT (SELECT count(*) FROM concept_domain) + (SELECT count(*) FROM vocabulary)
     + (SELECT count(*) FROM (SELECT DISTINCT * FROM concept)) AS "count"
