SELECT * FROM {{final_raw_data}}
