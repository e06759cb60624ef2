WITH msgs AS (SELECT DISTINCT * FROM chat_messages)
SELECT conv_id, turn, regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), 'gsk_[a-zA-Z0-9]{10,}', '[REDACTED]', 'g'), 'Bearer[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+[a-zA-Z0-9_\-]{15,}', '[REDACTED]', 'g'), 'https://[a-z0-9]{20,}\.supabase\.co', '[REDACTED]', 'g') AS text FROM msgs
