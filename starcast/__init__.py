"""starcast: predict the stars a user would give a business, as Spark jobs.

The library reads ratings and user, business and photo profiles, scores
candidate (user, business) pairs with item-based collaborative filtering over
Pearson similarity, builds feature tables for boosted regression trees, blends
both predictors and reports the error of a prediction set.  Every step is a
DataFrame or Spark ML operation, so the work is partitioned and shuffled by
Spark rather than gathered on one machine.
"""

__version__ = "0.1.0"
