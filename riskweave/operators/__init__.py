"""DataFrame operators: cleaning, scoring, views, joins, reports, sketches and models."""
