SELECT * FROM ${annual_measures_with_baseline} WHERE year IN (2023, 2024)
