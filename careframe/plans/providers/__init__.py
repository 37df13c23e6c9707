"""Reconcile provider identifiers (NPIs) across source systems."""
