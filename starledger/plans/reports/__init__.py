"""The eight standard reports and the batch job that publishes them."""
