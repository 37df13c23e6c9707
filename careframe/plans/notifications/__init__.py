"""Completeness and timeliness of health information exchange (HIE) notifications."""
