"""Ranking, clustering, similarity and recommendation models built from listening history."""
