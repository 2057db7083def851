-- DMS regions with feature flags.
SELECT id, CASE WHEN region_name IN ('', 'None') THEN NULL ELSE region_name END AS region_name, active_status, state_id,
       CASE WHEN gst_number IN ('', 'None') THEN NULL ELSE gst_number END AS gst_number,
       CASE WHEN region_code IN ('', 'None') THEN NULL ELSE region_code END AS region_code,
       store_enabled AS shop_enabled, is_merchant_ondc_orders_accepted, is_ondc_collection_amount_accepted,
       is_ondc_enabled, ondc_collection_amount_limit, is_pincode_config_enabled
FROM orders_regions
