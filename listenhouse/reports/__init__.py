"""Exact reports on listener behaviour and play activity."""
