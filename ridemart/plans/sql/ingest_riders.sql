SELECT CAST(rider_id AS VARCHAR) AS rider_id, first, last, address, birthday, account_start_date,
  account_end_date, is_member
FROM riders
