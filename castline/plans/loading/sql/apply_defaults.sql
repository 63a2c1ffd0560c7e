WITH offered AS (
    SELECT *,
           coalesce(if(table_name = 'streams',
                       viewers IS NULL AND list_contains(omitted, 'viewers'),
                       is_private IS NULL AND list_contains(omitted, 'is_private')), false) AS defaulted
    FROM load_rows
    WHERE table_name IN ('streams', 'chats')
)
SELECT row_no,
       table_name,
       CASE WHEN table_name = 'streams' THEN if(defaulted, 0, viewers) END AS viewers,
       CASE WHEN table_name = 'chats' THEN if(defaulted, false, is_private) END AS is_private,
       defaulted
FROM offered
