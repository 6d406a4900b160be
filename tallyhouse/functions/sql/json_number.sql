-- Field $2 of the JSON object $1 if it is a number.
CASE WHEN json_type($1, $2) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST($1 ->> $2 AS DOUBLE) END
