"""Matching clinical events to claims, HIE encounters and authorizations."""
