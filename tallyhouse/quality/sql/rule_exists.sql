-- Table $1 has column $2.
SELECT 'exists' AS rule, '$2' AS column_name, 1::BIGINT AS evaluated, 1 - count(*) AS failed
FROM (DESCRIBE $1) described
WHERE described.column_name = '$2'
