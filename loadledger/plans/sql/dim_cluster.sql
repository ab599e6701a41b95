SELECT * FROM dim_cluster
