-- The tier of the lifetime value $1.
CASE WHEN $1 >= 1000 THEN 'platinum' WHEN $1 >= 500 THEN 'gold' WHEN $1 >= 100 THEN 'silver' ELSE 'bronze' END
