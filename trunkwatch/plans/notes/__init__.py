"""Publish customer notes from CSV exports and analyse the entities they mention."""
