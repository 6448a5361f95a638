SELECT DISTINCT result_id, r.published_at AS result_published_at, qualify_id,
  q.published_at AS qualify_published_at, race_id, quali_position, q1, grid, race_position_order
FROM race_results r JOIN qualifying q USING (race_id, driver_id, constructor_id)
WHERE epoch_us(r.published_at) - epoch_us(q.published_at) BETWEEN 0 AND 168 * 3600000000
