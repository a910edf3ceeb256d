"""Star schema, audits, reports and recommendations for the listening history."""
