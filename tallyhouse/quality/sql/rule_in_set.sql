-- Column $2 of table $1 is one of the space-separated words $3.
SELECT 'in_set' AS rule, '$2' AS column_name, count($2) AS evaluated,
    count(*) FILTER (NOT list_contains(string_split('$3', ' '), $2)) AS failed
FROM $1
