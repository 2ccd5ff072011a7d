"""Models of visit duration, response, travel and effectiveness, built on Spark ML."""
