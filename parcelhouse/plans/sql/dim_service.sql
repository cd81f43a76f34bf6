SELECT * FROM dim_service
