WITH replies AS (SELECT request_id, h.attempt AS attempt, CASE WHEN h IS NOT NULL THEN regexp_replace(regexp_replace(regexp_replace(json_extract_string(h.body, '$.choices[0].message.content'), 'gsk_[a-zA-Z0-9]{10,}', '[REDACTED]', 'g'), 'Bearer[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+[a-zA-Z0-9_\-]{15,}', '[REDACTED]', 'g'), 'https://[a-z0-9]{20,}\.supabase\.co', '[REDACTED]', 'g') END AS reply
  FROM (SELECT request_id, list_filter(attempts, lambda a: coalesce((a.status BETWEEN 200 AND 299 AND CASE WHEN json_valid(a.body) THEN json_type(a.body, '$.choices[0].message.content') = 'VARCHAR' AND json_extract_string(a.body, '$.choices[0].message.content') <> '' ELSE false END), false))[1] AS h FROM assistant_requests))
SELECT request_id, attempt, reply FROM replies
