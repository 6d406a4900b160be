-- $1 over $2, both whole numbers or cent amounts, rounded half away from zero to $3 places.
CAST(
    CAST(
        sign($1) * ((2 * abs(CAST(($1) * 100 AS HUGEINT)) * CAST(pow(10, $3) AS HUGEINT) + CAST(($2) * 100 AS HUGEINT))
        // nullif(2 * CAST(($2) * 100 AS HUGEINT), 0))
    AS DECIMAL(24, 0)) * CAST(pow(10, -$3) AS DECIMAL(5, 4))
AS DECIMAL(18, $3))
