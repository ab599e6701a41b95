SELECT * FROM fact_funding
