"""DataFrame-to-DataFrame operators: cleaning, joins, reports, audits and analytics."""
