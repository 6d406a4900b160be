SELECT * REPLACE (
    ${label(email)} AS email, ${label(segment)} AS segment, ${label(acquisition_channel)} AS acquisition_channel
)
FROM db_users
WHERE regexp_full_match(db_users.email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
