-- Customers a first load writes.
SELECT id, CASE WHEN name IN ('', 'None') THEN NULL ELSE name END AS customer_name,
       CASE WHEN phone IN ('', 'None') THEN NULL ELSE phone END AS customer_phone,
       CASE WHEN email IN ('', 'None') THEN NULL ELSE email END AS customer_email,
       CASE WHEN type IN ('', 'None') THEN NULL ELSE type END AS type,
       CASE WHEN user_status IN ('', 'None') THEN NULL ELSE user_status END AS user_status,
       CASE WHEN customer_key IN ('', 'None') THEN NULL ELSE customer_key END AS customer_key,
       CASE WHEN payment_mode IN ('', 'None') THEN NULL ELSE payment_mode END AS payment_mode,
       created_on, client_id, CASE WHEN city IN ('', 'None') THEN NULL ELSE city END AS city,
       attempt AS no_of_attempt, delivery_type_id
FROM customer_customer WHERE created_on > TIMESTAMP '2025-02-01 00:00:00'
