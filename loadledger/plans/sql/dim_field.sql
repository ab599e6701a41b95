SELECT * FROM dim_field
