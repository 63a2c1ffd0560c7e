WITH RECURSIVE follows AS (
    SELECT s.user_id AS subscriber, c.user_id AS owner
    FROM subscriptions AS s
    JOIN channels AS c USING (channel_id)
    WHERE subscriber IN (SELECT user_id FROM users) AND owner IN (SELECT user_id FROM users)
),
links (user_id, neighbour) AS (SELECT subscriber, owner FROM follows UNION SELECT owner, subscriber FROM follows),
lowest (user_id, component_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM users
    UNION ALL
    SELECT neighbour, min(lowest.component_id)
    FROM lowest
    JOIN links USING (user_id)
    JOIN recurring.lowest AS known ON known.user_id = neighbour
    WHERE lowest.component_id < known.component_id
    GROUP BY neighbour
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest
