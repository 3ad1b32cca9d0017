"""Approximate aggregations using fixed-size sketches, for queries where exact results are not worth the shuffle."""
