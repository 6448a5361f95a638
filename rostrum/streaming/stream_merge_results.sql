SELECT DISTINCT result_id, published_at, race_year, race_date, country, alt, driver_nationality,
  constructor_nationality, grid, race_position_order
FROM race_results
JOIN races USING (race_id)
JOIN circuits USING (circuit_id)
JOIN drivers USING (driver_id)
JOIN constructors USING (constructor_id)
