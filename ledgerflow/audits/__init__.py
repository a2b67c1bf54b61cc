"""Read-only audits of the feed, master data and posted records."""
