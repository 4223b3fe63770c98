SELECT * FROM weekend_table
