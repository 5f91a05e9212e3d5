
SELECT message_id, any_value(publish_time) AS publish_time, any_value(data) AS data
FROM order_messages GROUP BY message_id
