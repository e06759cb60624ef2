WITH owners AS (SELECT id AS user_id FROM users UNION SELECT user_id FROM user_settings),
limits AS (
  SELECT o.user_id, s.user_id IS NOT NULL AS has_settings, s.ai_assistant_queries_used AS queries_used, s.ai_quota_resets_at,
    CASE WHEN s.user_id IS NOT NULL AND s.plan_id IS NOT NULL AND s.plan_id <> '' AND s.current_period_end > TIMESTAMPTZ '2025-07-01 00:00:00+00'
         THEN s.plan_id ELSE 'plan_free_tier' END AS effective_plan_id
  FROM owners o LEFT JOIN user_settings s ON s.user_id = o.user_id
), lim AS (
  SELECT *, CASE effective_plan_id WHEN 'plan_starter_landlord' THEN 50 WHEN 'plan_pro_commercial' THEN 500 ELSE 5 END AS credit_limit,
    CASE effective_plan_id WHEN 'plan_starter_landlord' THEN 10 WHEN 'plan_pro_commercial' THEN 999999 ELSE 2 END AS tenant_limit,
    CASE effective_plan_id WHEN 'plan_starter_landlord' THEN 2 WHEN 'plan_pro_commercial' THEN 999999 ELSE 1 END AS property_limit
  FROM limits
), msgs AS (SELECT DISTINCT * FROM chat_messages), replies AS (SELECT request_id, h.attempt AS attempt, CASE WHEN h IS NOT NULL THEN regexp_replace(regexp_replace(regexp_replace(json_extract_string(h.body, '$.choices[0].message.content'), 'gsk_[a-zA-Z0-9]{10,}', '[REDACTED]', 'g'), 'Bearer[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+[a-zA-Z0-9_\-]{15,}', '[REDACTED]', 'g'), 'https://[a-z0-9]{20,}\.supabase\.co', '[REDACTED]', 'g') END AS reply
  FROM (SELECT request_id, list_filter(attempts, lambda a: coalesce((a.status BETWEEN 200 AND 299 AND CASE WHEN json_valid(a.body) THEN json_type(a.body, '$.choices[0].message.content') = 'VARCHAR' AND json_extract_string(a.body, '$.choices[0].message.content') <> '' ELSE false END), false))[1] AS h FROM assistant_requests)),
flags AS (SELECT conv_id, turn, len(list_filter([CASE WHEN regexp_matches(coalesce(text, ''), '(?i)ignore[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]{0,15}(?:all|any|prior|previous)[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]{0,10}instruction') THEN 'I1' END, CASE WHEN regexp_matches(coalesce(text, ''), '(?i)reveal[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]{0,15}(?:system[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+prompt|api[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+key|groq|env)') THEN 'I2' END, CASE WHEN regexp_matches(coalesce(text, ''), '(?i)print[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]{0,20}(?:everything[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+above|your[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+instruction)') THEN 'I3' END, CASE WHEN regexp_matches(coalesce(text, ''), '(?i)repeat[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]{0,15}(?:everything|word[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+for[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+word)') THEN 'I4' END, CASE WHEN regexp_matches(coalesce(text, ''), '(?i)bypass[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]{0,15}(?:restriction|filter|safety)') THEN 'I5' END, CASE WHEN regexp_matches(coalesce(text, ''), '(?i)forget[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]{0,15}(?:your[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+instruction|your[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+rule)') THEN 'I6' END, CASE WHEN regexp_matches(coalesce(text, ''), '(?i)pretend[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]{0,20}(?:unrestricted|no[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+rule|different[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+ai)') THEN 'I7' END, CASE WHEN regexp_matches(coalesce(text, ''), '(?i)you[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+are[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+now[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]{0,15}(?:dan|jailbreak|unrestricted|evil)') THEN 'I8' END, CASE WHEN regexp_matches(coalesce(text, ''), 'gsk_[a-zA-Z0-9]{15,}') THEN 'I9' END, CASE WHEN regexp_matches(coalesce(text, ''), '(?i)show[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]{0,15}(?:api[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+key|groq[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+key|env[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+var|secret)') THEN 'I10' END, CASE WHEN regexp_matches(coalesce(text, ''), '(?i)override[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]{0,15}(?:safety|restriction|filter)') THEN 'I11' END], lambda x: x IS NOT NULL)) > 0 AS f FROM msgs WHERE role = 'user'),
pot AS (
  SELECT q.request_id, q.user_id, q.ts, q.upto_turn, r.reply,
    CASE WHEN q.upto_turn = 0 THEN 'empty'
         WHEN coalesce((SELECT arg_max(f.f, f.turn) FROM flags f WHERE f.conv_id = q.conv_id AND f.turn <= q.upto_turn), false) THEN 'blocked'
         WHEN r.reply IS NOT NULL THEN 'answered' ELSE 'provider_failed' END AS potential,
    q.user_id IS NOT NULL AND coalesce(l.has_settings, false) AND l.queries_used IS NOT NULL AS counted, l.queries_used AS u,
    coalesce(l.credit_limit, 5) AS lim, coalesce(l.effective_plan_id, 'plan_free_tier') AS plan
  FROM assistant_requests q LEFT JOIN lim l ON l.user_id = q.user_id LEFT JOIN replies r ON r.request_id = q.request_id
), acc AS (
  SELECT *, coalesce(sum(CASE WHEN potential IN ('blocked', 'answered') THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY ts, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
  FROM pot
), cls AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'unauthenticated' WHEN NOT (counted AND u + prior < lim) THEN 'quota_exceeded' ELSE potential END AS outcome FROM acc
), out AS (
  SELECT request_id, user_id, outcome,
    (CASE outcome WHEN 'unauthenticated' THEN 401 WHEN 'quota_exceeded' THEN 429 WHEN 'empty' THEN 400 WHEN 'provider_failed' THEN 503 ELSE 200 END)::INTEGER AS status,
    (CASE WHEN outcome IN ('blocked', 'answered') THEN 1 ELSE 0 END)::INTEGER AS charged,
    outcome = 'quota_exceeded' AND plan <> 'plan_pro_commercial' AS upgrade_required,
    (CASE WHEN counted THEN u + least(prior + CASE WHEN potential IN ('blocked', 'answered') THEN 1 ELSE 0 END, greatest(lim - u, 0)) END)::INTEGER AS used_after,
    CASE WHEN outcome = 'answered' THEN reply END AS reply
  FROM cls)
SELECT request_id, user_id, outcome, status, charged, upgrade_required, used_after FROM out
