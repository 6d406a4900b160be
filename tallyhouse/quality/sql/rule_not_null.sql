-- Column $2 of table $1 has no nulls.
SELECT 'not_null' AS rule, '$2' AS column_name, count(*) AS evaluated, count(*) - count("$2") AS failed FROM $1
