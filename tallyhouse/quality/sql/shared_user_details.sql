SELECT *, failed = 0 AS success FROM (
    ${rule_key(db_users, email)} UNION ALL ${rule_key(db_users, username)} UNION ALL ${rule_key(db_users, phone)}
)
WHERE rule = 'unique'
