-- The bytes $1 as JSON, or null unless they are one well-formed UTF-8 object.
CASE WHEN json_type(TRY_CAST(try(decode($1)) AS JSON)) = 'OBJECT' THEN TRY_CAST(try(decode($1)) AS JSON) END
