"""DataFrame operators: cleaning, dimensions, facts, views, reports and audits."""
