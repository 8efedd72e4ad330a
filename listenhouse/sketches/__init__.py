"""Sketch-based approximations for queries whose exact results need a much larger shuffle."""
