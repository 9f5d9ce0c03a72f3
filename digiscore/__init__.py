"""digiscore: a Spark-native daily customer digitalisation scoring and segmentation engine.

Raw daily drops are curated, turned into per-customer features, scored with the
Customer Digitalization Index (CDI), grouped into segments with a standardise ->
PCA -> K-Means model, stabilised from day to day with hysteresis, and monitored
through drift, churn and completion metrics and the alarms built on them.

Every stage is a DataFrame transformation planned by Catalyst; only model
parameters, partition names and one-row summaries reach the Spark driver.
"""

__version__ = "0.1.0"
