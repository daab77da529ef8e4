"""Endpoint catalog jobs: display name tracking and report coverage audits."""
