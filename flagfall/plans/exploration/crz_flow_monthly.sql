SELECT year_month,
       if(pickup_is_crz_zone,
          if(dropoff_is_crz_zone, 'within', 'outbound'),
          if(dropoff_is_crz_zone, 'inbound', 'outside')) AS flow,
       count(*) AS trips, count(*) FILTER (fee > 0) AS charged_trips, round(sum(fee), 2) AS fee_total
FROM (SELECT *, coalesce(if(isnan(cbd_congestion_fee), NULL, cbd_congestion_fee), 0) AS fee FROM $flagged_trips)
GROUP BY ALL
