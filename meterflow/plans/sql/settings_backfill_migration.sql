SELECT user_id, rate_mode, fixed_rate, slabs, inv_lang, premium_receipt, display_name, plan_id, billing_cycle, subscription_status, current_period_end, ai_assistant_queries_used, ai_quota_resets_at, default_fixed_charge, default_tax_percent, updated_at FROM user_settings UNION ALL
SELECT u.id AS user_id, 'fixed' AS rate_mode, 0::DECIMAL(10,2) AS fixed_rate, []::STRUCT(lo DECIMAL(12,2), hi DECIMAL(12,2), rate DECIMAL(10,2))[] AS slabs,
  'both' AS inv_lang, '' AS premium_receipt, '' AS display_name, 'plan_free_tier' AS plan_id, 'monthly' AS billing_cycle, 'active' AS subscription_status,
  NULL::TIMESTAMPTZ AS current_period_end, 0 AS ai_assistant_queries_used, TIMESTAMPTZ '2025-08-01 00:00:00+00' AS ai_quota_resets_at,
  0::DECIMAL(10,2) AS default_fixed_charge, 0::DECIMAL(5,2) AS default_tax_percent, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS updated_at
FROM users u WHERE u.id NOT IN (SELECT user_id FROM user_settings)
