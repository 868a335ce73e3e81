"""Approximate aggregations using bounded-size sketches, where exact results would shuffle every ID."""
