-- Column $2 of table $1 has no nulls and no repeats.
${rule_not_null($1, $2)}
UNION ALL
SELECT 'unique', '$2', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(*) OVER (PARTITION BY $2) AS copies FROM $1 WHERE $2 IS NOT NULL)
