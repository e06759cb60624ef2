WITH msgs AS (SELECT DISTINCT * FROM chat_messages), last AS (SELECT conv_id, max(turn) AS turn, arg_max_null(text, turn) AS text FROM msgs WHERE role = 'user' GROUP BY conv_id)
SELECT conv_id, turn, text FROM last
