SELECT * FROM dim_payment
