"""vialtrust: a Spark-native compliance and fraud analytics job for driver-licensing feeds.

Raw feeds of driving-school classes, fitness exams and licence-registry updates are landed
as bronze (validated, deduplicated, fingerprinted), curated into silver, modelled as a gold
star schema, reconciled per citizen into a compliance table with a risk tier, and screened
by rule-based fraud alerts. Every step is a lazy DataFrame transformation.
"""

__version__ = "0.1.0"
