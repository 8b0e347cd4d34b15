SELECT CAST(payment_id AS VARCHAR) AS payment_id, date, amount, CAST(rider_id AS VARCHAR) AS rider_id FROM payments
