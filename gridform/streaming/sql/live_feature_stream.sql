SELECT * FROM live_feature_rows
