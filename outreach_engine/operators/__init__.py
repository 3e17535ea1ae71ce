"""Set-based operators over the outreach tables."""
