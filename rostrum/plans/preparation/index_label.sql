SELECT top_3, (row_number() OVER (ORDER BY count(*) DESC, top_3) - 1)::INTEGER AS label,
  (top_3 = 'yes')::INTEGER AS pinned_label, count(*) AS entries,
  count(*) / sum(count(*)) OVER () AS share
FROM archived_entries GROUP BY top_3
