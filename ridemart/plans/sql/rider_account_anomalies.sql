, r AS (
  SELECT d.*, x.birthday AS raw_birthday, x.account_start_date AS raw_start, x.account_end_date AS raw_end,
         x.is_member AS raw_member, x.rider_id AS raw_id
  FROM dim_riders d JOIN riders x ON d.rider_id = CAST(x.rider_id AS INTEGER)
)
SELECT raw_id AS rider_id, 'bad_birthday' AS issue, raw_birthday AS raw_value FROM r WHERE birthday IS NULL
UNION ALL SELECT raw_id, 'bad_start', raw_start FROM r WHERE account_start_date IS NULL
UNION ALL SELECT raw_id, 'end_before_start', raw_end FROM r WHERE account_end_date < account_start_date
UNION ALL SELECT raw_id, 'born_after_start', raw_birthday FROM r WHERE birthday > account_start_date
UNION ALL SELECT raw_id, 'bad_member_flag', raw_member FROM r WHERE is_member IS NULL
