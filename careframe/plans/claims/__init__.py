"""Claim-level jobs. Claims delivered more than once are deduplicated."""
