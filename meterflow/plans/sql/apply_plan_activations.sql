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
, acc AS (
  SELECT c.user_id, c.ts, c.activation_id, p.new_plan_id, p.new_billing_cycle, p.new_period_end, p.receipt_json
  FROM calls c JOIN plan_activations p ON p.activation_id = c.activation_id WHERE c.reason IS NULL AND c.has
), last_acc AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, activation_id DESC) = 1),
first_acc AS (SELECT user_id, min(ts) AS first_ts FROM acc GROUP BY user_id)
SELECT s.user_id, s.rate_mode, s.fixed_rate, s.slabs, s.inv_lang,
  CASE WHEN l.user_id IS NULL THEN s.premium_receipt ELSE l.receipt_json END AS premium_receipt, s.display_name,
  CASE WHEN l.user_id IS NULL THEN s.plan_id ELSE l.new_plan_id END AS plan_id,
  CASE WHEN l.user_id IS NULL THEN s.billing_cycle ELSE l.new_billing_cycle END AS billing_cycle,
  CASE WHEN l.user_id IS NULL THEN s.subscription_status ELSE 'active' END AS subscription_status,
  CASE WHEN l.user_id IS NULL THEN s.current_period_end ELSE l.new_period_end END AS current_period_end,
  s.ai_assistant_queries_used,
  coalesce(s.ai_quota_resets_at, CASE WHEN fa.user_id IS NOT NULL THEN date_trunc('month', fa.first_ts) + INTERVAL 1 MONTH END) AS ai_quota_resets_at,
  s.default_fixed_charge, s.default_tax_percent,
  CASE WHEN l.user_id IS NULL THEN s.updated_at ELSE l.ts END AS updated_at
FROM user_settings s LEFT JOIN last_acc l ON l.user_id = s.user_id LEFT JOIN first_acc fa ON fa.user_id = s.user_id
