WITH d AS (
  SELECT *, CASE WHEN actor_role = 'service_role' THEN NULL
    WHEN actor_id IS NULL OR actor_role = 'anon' THEN 'anonymous'
    WHEN op = 'delete' THEN 'settings_delete'
    WHEN NOT ((op = 'insert' AND coalesce(new_user_id = actor_id, false))
      OR (op = 'update' AND coalesce(old_user_id = actor_id, false) AND coalesce(new_user_id = actor_id, false))) THEN 'not_owner'
    WHEN op = 'update' THEN CASE
       WHEN old_settings.plan_id IS DISTINCT FROM new_settings.plan_id THEN 'plan_id'
       WHEN old_settings.current_period_end IS DISTINCT FROM new_settings.current_period_end THEN 'current_period_end'
       WHEN old_settings.ai_quota_resets_at IS DISTINCT FROM new_settings.ai_quota_resets_at THEN 'ai_quota_resets_at'
       WHEN old_settings.billing_cycle IS DISTINCT FROM new_settings.billing_cycle THEN 'billing_cycle'
       WHEN new_settings.ai_assistant_queries_used < old_settings.ai_assistant_queries_used
         OR new_settings.ai_assistant_queries_used > old_settings.ai_assistant_queries_used + 1 THEN 'ai_assistant_queries_used' END
    END AS refused_by
  FROM row_changes WHERE table_name = 'user_settings'
), upd AS (
  SELECT new_settings.* FROM d WHERE refused_by IS NULL AND op = 'update' AND new_settings.user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY new_settings.user_id ORDER BY change_id DESC) = 1
), del AS (SELECT coalesce(old_settings.user_id, old_user_id) AS user_id FROM d WHERE refused_by IS NULL AND op = 'delete')
SELECT s.user_id, s.rate_mode, CASE WHEN u.user_id IS NULL THEN s.fixed_rate ELSE u.fixed_rate END AS fixed_rate, s.slabs, s.inv_lang, s.premium_receipt,
  CASE WHEN u.user_id IS NULL THEN s.display_name ELSE u.display_name END AS display_name,
  CASE WHEN u.user_id IS NULL THEN s.plan_id ELSE u.plan_id END AS plan_id,
  CASE WHEN u.user_id IS NULL THEN s.billing_cycle ELSE u.billing_cycle END AS billing_cycle, s.subscription_status,
  CASE WHEN u.user_id IS NULL THEN s.current_period_end ELSE u.current_period_end END AS current_period_end,
  CASE WHEN u.user_id IS NULL THEN s.ai_assistant_queries_used ELSE u.ai_assistant_queries_used END AS ai_assistant_queries_used,
  CASE WHEN u.user_id IS NULL THEN s.ai_quota_resets_at ELSE u.ai_quota_resets_at END AS ai_quota_resets_at,
  s.default_fixed_charge, s.default_tax_percent, s.updated_at
FROM user_settings s LEFT JOIN upd u ON u.user_id = s.user_id
WHERE s.user_id NOT IN (SELECT user_id FROM del WHERE user_id IS NOT NULL)
