SELECT * FROM fact_enrollment
