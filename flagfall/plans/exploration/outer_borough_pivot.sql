SELECT year_month,
       max(trips) FILTER (pickup_borough = 'Bronx') AS bronx,
       max(trips) FILTER (pickup_borough = 'Brooklyn') AS brooklyn
FROM $outer_borough_trend
GROUP BY ALL
ORDER BY year_month
