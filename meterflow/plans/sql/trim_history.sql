WITH msgs AS (SELECT DISTINCT * FROM chat_messages), v AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) AS rn FROM msgs
  WHERE role IN ('user', 'assistant') AND text IS NOT NULL AND text <> '')
SELECT conv_id, turn, role, substring(text, 1, 2000) AS text FROM v WHERE rn <= 20
