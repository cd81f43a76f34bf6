SELECT * FROM dim_branch
