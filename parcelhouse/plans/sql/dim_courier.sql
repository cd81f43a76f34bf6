SELECT * FROM dim_courier
