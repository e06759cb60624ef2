WITH owners AS (SELECT id AS user_id FROM users UNION SELECT user_id FROM user_settings),
plans AS (
  SELECT o.user_id, s.plan_id AS stored_plan_id, s.current_period_end,
    CASE WHEN s.plan_id <> '' AND s.current_period_end > TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN s.plan_id ELSE 'plan_free_tier' END AS effective_plan_id
  FROM owners o LEFT JOIN user_settings s USING (user_id)
), counts AS (
  SELECT user_id, count(*) FILTER (WHERE move_out_date IS NULL) AS active_tenants, count(DISTINCT property_name) AS properties
  FROM tenants GROUP BY user_id
)
SELECT user_id, stored_plan_id, current_period_end, effective_plan_id,
  coalesce(stored_plan_id IN ('plan_starter_landlord', 'plan_pro_commercial'), false)
    AND coalesce(current_period_end <= TIMESTAMPTZ '2025-07-01 00:00:00+00', true) AS lapsed,
  active_tenants, greatest(active_tenants - CASE effective_plan_id WHEN 'plan_starter_landlord' THEN 10 WHEN 'plan_pro_commercial' THEN 999999 ELSE 2 END, 0) AS tenants_over,
  properties, greatest(properties - CASE effective_plan_id WHEN 'plan_starter_landlord' THEN 2 WHEN 'plan_pro_commercial' THEN 999999 ELSE 1 END, 0) AS properties_over
FROM plans JOIN counts USING (user_id)
WHERE tenants_over > 0 OR properties_over > 0
