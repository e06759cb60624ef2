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
), mv AS (
  SELECT change_id, new_tenant.tenant_id AS tenant_id, actor_id AS user_id, new_tenant.property_name AS new_property_name
  FROM row_changes WHERE table_name = 'tenants' AND op = 'update' AND actor_role = 'authenticated' AND actor_id IS NOT NULL
    AND old_tenant.property_name IS DISTINCT FROM new_tenant.property_name)
SELECT mv.change_id, mv.tenant_id, mv.user_id, mv.new_property_name,
  mv.new_property_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tenants t WHERE t.user_id = mv.user_id AND t.property_name = mv.new_property_name)
  AND (SELECT count(DISTINCT property_name) FROM tenants t WHERE t.user_id = mv.user_id) >= coalesce(l.property_limit, 1) AS blocked
FROM mv LEFT JOIN limits l ON l.user_id = mv.user_id
