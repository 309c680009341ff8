"""DataFrame-to-DataFrame operators: cleaning, joins, profiles, features,
sampling, metrics, oversampling and the boosted-tree model."""
