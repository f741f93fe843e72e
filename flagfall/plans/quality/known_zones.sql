-- Zones whose side of the toll boundary is common knowledge.
SELECT unnest(names) AS pickup_zone_name, expected
FROM (VALUES
    (['Battery Park City', 'World Trade Center', 'SoHo', 'Greenwich Village South', 'Times Sq/Theatre District',
      'Midtown Center'], true),
    (['Battery Park', 'Central Park', 'Upper East Side North', 'Yorkville East', 'JFK Airport', 'LaGuardia Airport',
      'Astoria'], false)
) AS sides(names, expected)
