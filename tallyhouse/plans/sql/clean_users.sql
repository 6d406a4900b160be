SELECT * REPLACE (
    ${label(email)} AS email, ${label(segment)} AS segment, ${label(acquisition_channel)} AS acquisition_channel
)
FROM db_users
WHERE user_id IS NOT NULL AND email IS NOT NULL
