WITH counted AS (
  SELECT file_name, line_no, line_text,
    CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+')
      THEN len(regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),'))::INTEGER
    END AS field_count
  FROM entry_lines
), judged AS (
  SELECT file_name, line_no,
    CASE
      WHEN row_number() OVER in_file = 1 THEN NULL
      WHEN coalesce(line_text, '') = '' THEN 'blank'
      WHEN line_text = first_value(line_text) OVER in_file THEN 'repeated_header'
      WHEN field_count IS NULL THEN 'bad_quoting'
      WHEN field_count <> coalesce(first_value(field_count) OVER in_file, 0) THEN 'field_count'
      WHEN line_no > min(line_no) OVER (PARTITION BY file_name, line_text) THEN 'repeated_line'
    END AS problem,
    field_count
  FROM counted
  WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
)
SELECT * FROM judged WHERE problem IS NOT NULL
