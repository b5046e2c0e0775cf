"""casegrain: loan-default analytics on wide, sparse, multi-table case data, built on Spark.

The library reduces one-to-many satellite histories to one feature row per case, profiles
and screens features, routes each case to a model fitted on the columns it actually has,
and evaluates the scores by ROC AUC. Every job is a DataFrame plan; see the README.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
