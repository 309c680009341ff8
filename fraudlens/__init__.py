"""fraudlens: card-payment analytics and fraud modelling on Apache Spark.

The package loads raw transaction, holder, card, label and merchant-category
data, cleans money text, joins everything into one modelling view, profiles it,
prepares training data (sampling, encoding, stratified splits, SMOTE) and
trains, evaluates, explains and applies a gradient-boosted classifier.  Every
step is a DataFrame-to-DataFrame function planned by Catalyst.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
