WITH owners AS (SELECT id AS user_id FROM users UNION SELECT user_id FROM user_settings),
plans AS (
  SELECT o.user_id, s.user_id IS NOT NULL AS has_settings,
    CASE WHEN s.user_id IS NOT NULL AND s.plan_id IS NOT NULL AND s.plan_id <> '' AND s.current_period_end > TIMESTAMPTZ '2025-07-01 00:00:00+00'
         THEN s.plan_id ELSE 'plan_free_tier' END AS effective_plan_id,
    s.ai_assistant_queries_used AS queries_used
  FROM owners o LEFT JOIN user_settings s ON s.user_id = o.user_id
), limits AS (
  SELECT user_id, has_settings, effective_plan_id,
    (CASE effective_plan_id WHEN 'plan_starter_landlord' THEN 50 WHEN 'plan_pro_commercial' THEN 500 ELSE 5 END)::INTEGER AS credit_limit,
    (CASE effective_plan_id WHEN 'plan_starter_landlord' THEN 10 WHEN 'plan_pro_commercial' THEN 999999 ELSE 2 END)::INTEGER AS tenant_limit,
    (CASE effective_plan_id WHEN 'plan_starter_landlord' THEN 2 WHEN 'plan_pro_commercial' THEN 999999 ELSE 1 END)::INTEGER AS property_limit,
    effective_plan_id = 'plan_pro_commercial' AS priority, queries_used
  FROM plans
), tq AS (
  SELECT l.user_id, coalesce(c.n, 0) < l.tenant_limit AS can_add
  FROM limits l LEFT JOIN (SELECT user_id, count(*) FILTER (WHERE move_out_date IS NULL) AS n FROM tenants GROUP BY user_id) c USING (user_id))
SELECT l.effective_plan_id, s.subscription_status, count(*) AS owners, count(*) FILTER (WHERE NOT tq.can_add) AS at_tenant_limit,
  count(*) FILTER (WHERE l.queries_used >= l.credit_limit) AS at_credit_limit
FROM limits l LEFT JOIN user_settings s USING (user_id) LEFT JOIN tq USING (user_id) GROUP BY ALL
