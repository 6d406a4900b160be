SELECT msg_partition, msg_offset, arrived_at,
    body ->> 'order_id' AS order_id, ${json_integer(body, 'user_id')} AS user_id, body ->> 'status' AS status,
    ${json_integer(body, 'item_count')}::INT AS item_count, ${json_number(body, 'subtotal')} AS subtotal,
    ${json_number(body, 'shipping_cost')} AS shipping_cost, ${json_number(body, 'tax_amt')} AS tax_amt,
    ${json_number(body, 'total_amt')} AS total_amt, body ->> 'payment_method' AS payment_method,
    body ->> 'created_at' AS created_at, body ->> 'updated_at' AS updated_at, body ->> 'carrier' AS carrier,
    body ->> 'tracking_number' AS tracking_number, body ->> 'shipped_at' AS shipped_at,
    body ->> 'delivered_at' AS delivered_at, len(items)::INT AS line_count,
    list_sum([${json_integer(item, 'quantity')} FOR item IN items])::BIGINT AS units,
    list_sum([${json_number(item, 'line_total')} FOR item IN items]) AS lines_total,
    ${read_time(created_at)}::DATE AS date_partition
FROM (SELECT *, ${json_object(msg_value)} AS body, TRY_CAST(body -> 'items' AS JSON[]) AS items FROM orders_topic)
