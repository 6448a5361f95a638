SELECT result_id,
  if(('0x' || md5('split:1:' || result_id)[:8])::BIGINT % 10000 < 7000, 'train', 'test') AS subset,
  if(subset = 'train', ('0x' || md5('fold:1:' || result_id)[:8])::BIGINT % 5, NULL)::INTEGER
    AS fold,
  top_3
FROM archived_entries
