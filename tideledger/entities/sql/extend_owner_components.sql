-- uses: booking_components
SELECT booking_id,
    min(component_id) FILTER (scope = 'earlier') AS old_component_id,
    min(component_id) FILTER (scope = 'all') AS component_id
FROM booking_components
GROUP BY booking_id
