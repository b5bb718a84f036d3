"""Model training and inference on Spark, using historical ticket and sensor data."""
