WITH waiting AS (
    SELECT body ->> 'order_id' AS order_id, ${json_number(body, 'total_amt')} AS total_amt,
        upper(trim(body -> 'shipping_address' ->> 'country', ' ')) AS code
    FROM (SELECT *, ${json_object(msg_value)} AS body FROM orders_topic)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, msg_offset DESC, msg_partition DESC) = 1
)
SELECT country_code, country_name, region, count(order_id) AS order_count, coalesce(fsum(total_amt), 0) AS order_total
FROM waiting FULL JOIN country_codes ON code = country_code
GROUP BY ALL
