-- the stored merchant dimension
SELECT merchant_id, industry, signup_date::DATE AS signup_date, avg_ticket_size, weekly_txn_rate, decline_rate FROM merchants
