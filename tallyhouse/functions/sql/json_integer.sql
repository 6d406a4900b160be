-- Field $2 of the JSON object $1 if it is an integer.
CASE WHEN json_type($1, $2) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST($1 ->> $2 AS BIGINT) END
