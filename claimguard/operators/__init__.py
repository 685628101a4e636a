"""DataFrame operators: analytics, reports, integrity checks, scoring and measures."""
