SELECT change_id, coalesce(new_settings.user_id, new_user_id) AS user_id,
  CASE WHEN old_settings.plan_id IS DISTINCT FROM new_settings.plan_id THEN 'plan_id'
       WHEN old_settings.current_period_end IS DISTINCT FROM new_settings.current_period_end THEN 'current_period_end'
       WHEN old_settings.ai_quota_resets_at IS DISTINCT FROM new_settings.ai_quota_resets_at THEN 'ai_quota_resets_at'
       WHEN old_settings.billing_cycle IS DISTINCT FROM new_settings.billing_cycle THEN 'billing_cycle'
       WHEN new_settings.ai_assistant_queries_used < old_settings.ai_assistant_queries_used
         OR new_settings.ai_assistant_queries_used > old_settings.ai_assistant_queries_used + 1 THEN 'ai_assistant_queries_used'
  END AS violation
FROM row_changes WHERE table_name = 'user_settings' AND op = 'update' AND actor_role = 'authenticated' AND actor_id IS NOT NULL
