SELECT * FROM (
    SELECT order_id,
        (item_count <> len(items)) IS TRUE AS count_mismatch,
        list_bool_or([round(i.line_total * 100) <> round(i.unit_price * 100) * i.quantity FOR i IN items]) IS TRUE
            AS line_mismatch,
        (list_count(line_cents) = len(items) AND round(subtotal * 100) <> coalesce(list_sum(line_cents), 0)) IS TRUE
            AS subtotal_mismatch,
        (round(total_amt * 100) <> round(subtotal * 100) + round(shipping_cost * 100) + round(tax_amt * 100)) IS TRUE
            AS total_mismatch
    FROM (SELECT *, [round(i.line_total * 100) FOR i IN items] AS line_cents FROM ${latest_orders})
)
WHERE count_mismatch OR line_mismatch OR subtotal_mismatch OR total_mismatch
