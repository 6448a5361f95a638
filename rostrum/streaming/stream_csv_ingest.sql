WITH judged AS (
  SELECT file_name,
    CASE
      WHEN coalesce(line_text, '') = '' THEN 'blank'
      WHEN line_text = 'result_id,race_year,race_date,race_name,country,driver_nationality,'
        || 'constructor_nationality,grid,alt,q1,points,race_position_order' THEN 'header'
      WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){12}') THEN 'accepted'
      ELSE 'rejected'
    END AS kind
  FROM entry_lines
)
SELECT file_name, count(*) FILTER (kind = 'blank') AS blank_lines,
  count(*) FILTER (kind = 'header') AS header_lines,
  count(*) FILTER (kind = 'accepted') AS accepted_lines,
  count(*) FILTER (kind = 'rejected') AS rejected_lines
FROM judged GROUP BY file_name
