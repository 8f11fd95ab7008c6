-- uses: revenue_metrics, vendor_utilization_metrics, vendor_response_metrics
SELECT md5(concat(metric_group, '|', dimension_type, '|', dimension_value, '|', metric_name)) AS metric_id, *
FROM (FROM revenue_metrics UNION ALL FROM vendor_utilization_metrics UNION ALL FROM vendor_response_metrics)
