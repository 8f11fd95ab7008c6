-- uses: booking_components
SELECT booking_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM booking_components WHERE scope = 'all'
