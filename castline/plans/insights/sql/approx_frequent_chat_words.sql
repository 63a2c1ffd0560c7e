WITH occurrences AS (
    SELECT date_trunc('month', timestamp)::DATE AS month_start,
           unnest(string_split_regex(message_text, '[ \t\n\r]')) AS word
    FROM messages
)
SELECT month_start, word, count(*) AS approx_count,
       (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_words
FROM occurrences
WHERE word <> ''
GROUP BY month_start, word
QUALIFY approx_count * 500 >= month_words
