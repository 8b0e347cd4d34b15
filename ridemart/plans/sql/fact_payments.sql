SELECT * FROM fact_payments
