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
), r AS (
  SELECT q.request_id, q.user_id, coalesce(l.has_settings, false) AND l.queries_used IS NOT NULL AS counted, l.queries_used AS u,
    coalesce(l.credit_limit, 5) AS lim, row_number() OVER (PARTITION BY q.user_id ORDER BY q.ts, q.request_id) AS n
  FROM assistant_requests q LEFT JOIN lim l ON l.user_id = q.user_id WHERE q.user_id IS NOT NULL)
SELECT request_id, user_id, counted AND u + n <= lim AS allowed,
  (CASE WHEN counted THEN least(u + n, greatest(u, lim)) END)::INTEGER AS used_after FROM r
