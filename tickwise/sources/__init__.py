"""Landed inputs (explicit schemas) and the stored tables they feed."""
