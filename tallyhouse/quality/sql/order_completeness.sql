SELECT 'not_null' AS rule, column_name, evaluated, evaluated - filled AS failed, evaluated = filled AS success
FROM (
    SELECT count(*) AS evaluated, count(COLUMNS(* EXCLUDE (carrier, tracking_number, shipped_at, delivered_at)))
    FROM db_orders
)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (evaluated))))
