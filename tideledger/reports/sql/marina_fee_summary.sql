-- uses: build_booking_facts
SELECT if(grouping(marina_code) = 1, 'COMPANY', 'MARINA') AS level, marina_code, count(*) AS bookings,
    count(DISTINCT owner_id) AS owners, count(DISTINCT boat_id) AS boats,
    sum(slip_fee)::DECIMAL(38, 2) AS total_fees, avg(slip_fee) AS avg_fee
FROM build_booking_facts
GROUP BY ROLLUP (marina_code)
