WITH RECURSIVE a AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, activation_id) AS rn FROM plan_activations
), s0 AS (
  SELECT DISTINCT a.user_id, s.user_id IS NOT NULL AS has, s.plan_id, s.current_period_end
  FROM a LEFT JOIN user_settings s ON s.user_id = a.user_id
), f(user_id, rn, activation_id, ts, has, plan, pend, reason) AS (
  SELECT user_id, 0::BIGINT, NULL::BIGINT, NULL::TIMESTAMPTZ, has, plan_id, current_period_end, NULL::VARCHAR FROM s0
  UNION ALL
  SELECT a.user_id, a.rn, a.activation_id, a.ts, f.has,
    CASE WHEN x.reason IS NULL THEN a.new_plan_id ELSE f.plan END,
    CASE WHEN x.reason IS NULL THEN a.new_period_end ELSE f.pend END,
    x.reason
  FROM f JOIN a ON a.user_id = f.user_id AND a.rn = f.rn + 1,
  LATERAL (SELECT CASE
    WHEN a.new_plan_id IS NULL OR a.new_plan_id NOT IN ('plan_free_tier', 'plan_starter_landlord', 'plan_pro_commercial') THEN 'invalid_plan'
    WHEN a.new_period_end IS NULL OR a.new_period_end < a.ts + INTERVAL 25 DAY THEN 'invalid_period'
    WHEN f.has AND f.pend > a.ts AND (CASE f.plan WHEN 'plan_free_tier' THEN 0 WHEN 'plan_starter_landlord' THEN 1 WHEN 'plan_pro_commercial' THEN 2 END) > (CASE a.new_plan_id WHEN 'plan_free_tier' THEN 0 WHEN 'plan_starter_landlord' THEN 1 WHEN 'plan_pro_commercial' THEN 2 END) THEN 'active_downgrade'
    WHEN NOT f.has THEN 'missing_settings' END AS reason) x
), calls AS (SELECT * FROM f WHERE rn > 0)
SELECT activation_id, user_id, reason IS NULL AS ok, reason,
  CASE WHEN has THEN plan END AS plan_after, CASE WHEN has THEN pend END AS period_end_after FROM calls
