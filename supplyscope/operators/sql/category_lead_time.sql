SELECT category, round_even(avg((actual_delivery - order_date)::DOUBLE) * 10::DOUBLE, 0) / 10::DOUBLE AS lead_time
FROM {_delivered} WHERE category IS NOT NULL GROUP BY category ORDER BY lead_time NULLS LAST, category
