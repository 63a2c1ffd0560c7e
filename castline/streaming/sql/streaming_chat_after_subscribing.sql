SELECT DISTINCT change_id, message_id, user_id, channel_id, changed_at AS subscribed_at, timestamp AS sent_at
FROM subscription_changes
JOIN chats USING (channel_id)
JOIN message_feed USING (chat_id, user_id)
WHERE NOT is_deleted
  AND changed_at = subscription_date
  AND timestamp BETWEEN changed_at AND changed_at + INTERVAL 1 HOUR
