"""Versioning for the raw event feed, where senders correct and resubmit daily patient records."""
