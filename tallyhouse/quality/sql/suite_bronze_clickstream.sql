SELECT *, failed = 0 AS success FROM (
    ${rule_exists(bronze_clickstream, event_id)}
    UNION ALL ${rule_exists(bronze_clickstream, event_type)}
    UNION ALL ${rule_exists(bronze_clickstream, timestamp)}
    UNION ALL ${rule_key(bronze_clickstream, event_id)}
    UNION ALL ${rule_not_null(bronze_clickstream, event_type)}
    UNION ALL ${rule_not_null(bronze_clickstream, timestamp)}
    UNION ALL ${rule_in_set(bronze_clickstream, device, desktop mobile tablet)}
    UNION ALL ${rule_in_set(
        bronze_clickstream, event_type, page_view click add_to_cart remove_from_cart purchase search wishlist_add
    )}
)
