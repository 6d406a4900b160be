SELECT *, failed = 0 AS success FROM (
    ${rule_in_set(db_users, segment, new returning loyal at_risk churned)}
    UNION ALL ${rule_in_set(db_users, acquisition_channel, organic paid_search social email referral direct)}
)
