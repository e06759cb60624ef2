SELECT a.activation_id, a.user_id, reason IS NULL AS ok, reason FROM (
  SELECT a.*, CASE
    WHEN a.new_plan_id IS NULL OR a.new_plan_id NOT IN ('plan_free_tier', 'plan_starter_landlord', 'plan_pro_commercial') THEN 'invalid_plan'
    WHEN a.new_period_end IS NULL OR a.new_period_end < a.ts + INTERVAL 25 DAY THEN 'invalid_period'
    WHEN s.user_id IS NOT NULL AND s.current_period_end > a.ts
      AND (CASE s.plan_id WHEN 'plan_free_tier' THEN 0 WHEN 'plan_starter_landlord' THEN 1 WHEN 'plan_pro_commercial' THEN 2 END)
        > (CASE a.new_plan_id WHEN 'plan_free_tier' THEN 0 WHEN 'plan_starter_landlord' THEN 1 WHEN 'plan_pro_commercial' THEN 2 END) THEN 'active_downgrade'
    WHEN s.user_id IS NULL THEN 'missing_settings' END AS reason
  FROM plan_activations a LEFT JOIN user_settings s ON s.user_id = a.user_id) a
