SELECT s.user_id, s.plan_id, s.current_period_end,
  floor(epoch(s.current_period_end - TIMESTAMPTZ '2025-07-01 00:00:00+00') / 86400)::INTEGER AS days_left,
  (SELECT count(*) FROM tenants t WHERE t.user_id = s.user_id AND t.move_out_date IS NULL) AS active_tenants,
  s.ai_assistant_queries_used AS queries_used
FROM user_settings s
WHERE s.plan_id IN ('plan_starter_landlord', 'plan_pro_commercial')
  AND s.current_period_end > TIMESTAMPTZ '2025-07-01 00:00:00+00'
  AND s.current_period_end <= TIMESTAMPTZ '2025-07-01 00:00:00+00' + INTERVAL 14 DAY
