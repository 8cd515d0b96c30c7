"""DataFrame-to-DataFrame building blocks: cleaning, labels, joins, sampling, metrics, models
and request scoring."""
