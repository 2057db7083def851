-- Riders holding more cash than their limit.
SELECT id, rider_key, cash_in_hand + in_progress_orders_cash AS exposure, driver_cash_limit,
       cash_in_hand + in_progress_orders_cash - driver_cash_limit AS excess
FROM rider_riderregistration
WHERE cash_in_hand IS NOT NULL AND in_progress_orders_cash IS NOT NULL AND driver_cash_limit IS NOT NULL
  AND cash_in_hand + in_progress_orders_cash > driver_cash_limit
