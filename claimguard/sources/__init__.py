"""Typed scans of the stored tables, claim-year buckets and published exports."""
