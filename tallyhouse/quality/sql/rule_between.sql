-- Column $2 of table $1 lies from $3 to $4, which may be null.
SELECT 'between' AS rule, '$2' AS column_name, count($2) AS evaluated, count(*) FILTER ($2 < $3 OR $2 > $4) AS failed
FROM $1
