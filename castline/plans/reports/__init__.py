"""The sixteen standard reports and the job that publishes them together."""
