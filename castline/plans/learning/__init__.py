"""Machine learning models of users, channels and games. Each job publishes holdout metrics alongside its results."""
