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
), cand AS (
  SELECT c.change_id, c.new_tenant.tenant_id AS tenant_id, c.new_tenant.user_id AS user_id, c.new_tenant.property_name AS pname,
    c.new_tenant.move_out_date IS NULL AS active,
    coalesce(l.tenant_limit, 2) AS tenant_limit, coalesce(l.property_limit, 1) AS property_limit,
    (SELECT count(*) FROM tenants t WHERE t.user_id = c.new_tenant.user_id AND t.move_out_date IS NULL) AS stored_active,
    (SELECT count(DISTINCT property_name) FROM tenants t WHERE t.user_id = c.new_tenant.user_id) AS stored_props,
    EXISTS (SELECT 1 FROM tenants t WHERE t.user_id = c.new_tenant.user_id AND t.property_name = c.new_tenant.property_name) AS known
  FROM row_changes c LEFT JOIN lim l ON l.user_id = c.new_tenant.user_id
  WHERE c.table_name = 'tenants' AND c.op = 'insert' AND c.actor_role = 'authenticated'
), firsts AS (
  SELECT user_id, pname, min(change_id) AS first_id FROM cand WHERE pname IS NOT NULL AND NOT known GROUP BY user_id, pname
), ranks AS (
  SELECT user_id, pname, row_number() OVER (PARTITION BY user_id ORDER BY first_id) AS r FROM firsts
), prop AS (
  SELECT c.*, (c.pname IS NULL OR c.known OR c.stored_props + r.r <= c.property_limit) AS prop_ok
  FROM cand c LEFT JOIN ranks r ON r.user_id IS NOT DISTINCT FROM c.user_id AND r.pname = c.pname
)
SELECT change_id, tenant_id, user_id, prop_ok AS accepted, CASE WHEN NOT prop_ok THEN 'property_quota_exceeded' END AS reason FROM prop
