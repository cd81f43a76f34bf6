SELECT * FROM dim_package
