-- uses: latest_subscription_state, build_owners
SELECT sub_id, customer_email, plan_name, mrr_amount, owner_id, owner_name
FROM latest_subscription_state LEFT JOIN build_owners ON owner_email = lower(customer_email)
WHERE is_active
